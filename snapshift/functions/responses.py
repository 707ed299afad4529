"""Column expressions over raw API response bodies.

Bodies are parsed with ``from_json`` against declared schemas. The envelope
reads every field as text, so only a body that is not a JSON object at all is
malformed; ``more`` is read again as a JSON boolean so that the string
``"false"`` does not pass for false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapshift import schemas

OK, MALFORMED, BAD_CODE, TRUNCATED = "ok", "malformed", "bad_code", "truncated"
END_MARK = "end of body"
BODY_SCHEMAS = {
    "playlist_list": schemas.PLAYLIST_LIST_BODY,
    "playlist_detail": schemas.PLAYLIST_DETAIL_BODY,
    "song_detail": schemas.SONG_DETAIL_BODY,
}


def envelope(body: Column) -> Column:
    """The body parsed with every field as text; NULL unless it is exactly one JSON object.

    It is parsed as the first element of an array that a mark ends, so text after the object,
    a closing bracket, a second object or single quotes make the array longer, shorter or
    invalid. Parse it once per row and pass it on.
    """
    array = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"code":"{END_MARK}"}}]')), schemas.BODY_ENVELOPE, {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(array), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))["code"] == END_MARK))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def is_malformed(env: Column) -> Column:
    """True when the body is not a JSON object: empty, HTML, cut off, or another JSON value."""
    return env.isNull()


def code_text(env: Column) -> Column:
    """The body's ``code`` as text: 200 and "200" both read as '200'; NULL if absent or malformed."""
    return F.when(~is_malformed(env), env["code"])


def more_flag(body: Column) -> Column:
    """The JSON boolean ``more``; NULL when missing, of another type, or the body is malformed."""
    return F.from_json(body, schemas.BODY_MORE)["more"]


def status(kind: Column, body: Column, env: Column) -> Column:
    """Validation status of one attempt, checked in order: malformed, bad_code, truncated, ok.

    ``env`` is the body's parsed envelope. A list whose ``more`` is not JSON
    false is truncated: the client never pages, so such a list is incomplete.
    Only list bodies are parsed a second time, for ``more``; detail bodies
    are never truncated.
    """
    code = env["code"]
    return (F.when(is_malformed(env), F.lit(MALFORMED))
            .when(code.isNull() | (code != F.lit("200")), F.lit(BAD_CODE))
            .when((kind == "playlist_list") & ~F.coalesce(more_flag(body) == F.lit(False), F.lit(False)),
                  F.lit(TRUNCATED))
            .otherwise(F.lit(OK)))


def parsed(kind_name: str, body: Column) -> Column:
    """The body parsed with the declared schema of its kind."""
    return F.from_json(body, BODY_SCHEMAS[kind_name])


def item_count(kind: Column, body: Column) -> Column:
    """Elements of the kind's main array: list playlists, detail trackIds or songs; NULL if absent."""
    def sized(arr: Column) -> Column:
        return F.when(arr.isNotNull(), F.size(arr))

    return (F.when(kind == "playlist_list", sized(parsed("playlist_list", body)["playlist"]))
            .when(kind == "playlist_detail", sized(parsed("playlist_detail", body)["playlist"]["trackIds"]))
            .when(kind == "song_detail", sized(parsed("song_detail", body)["songs"])))


def availability(privileges: Column, pos: Column) -> Column:
    """Availability of the element at ``pos`` from the privilege at the same position.

    NULL when there is no privilege at that position; false when it has no
    ``st`` or ``st`` is null; otherwise ``st >= 0``.
    """
    n = F.when(privileges.isNull(), F.lit(0)).otherwise(F.size(privileges))
    st = F.get(privileges, pos)["st"]
    return F.when(pos < n, F.coalesce(st >= 0, F.lit(False)))
