-- As daily_change_run, with the second capture's responses.
WITH api_responses AS (SELECT * FROM recapture_responses), @status, @capture,
@rundiff
