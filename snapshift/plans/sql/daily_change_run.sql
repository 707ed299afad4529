WITH @status, @capture,
@rundiff
