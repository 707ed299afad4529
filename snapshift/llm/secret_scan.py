"""Secrets in texts: known forms by pattern, other random strings by a battery of tests.

Every long token is tested as a random string of the encoding its characters suggest: are
its symbols uniform (chi-squared), do high and low ones alternate as by chance (runs), is
each independent of the one before (serial correlation)? Who passes must also be unlikely
as a natural string, where letters have their usual frequencies and letters, digits and
signs come in runs. If a natural string is 2^b times likelier as a random one, this has a
probability of 2^-b at most, whatever the corpus; these p-values of all long tokens set
the limit that keeps the expected share of false findings low (Benjamini-Hochberg).
Everything is column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
WORD = r"^[A-Z]?[a-z]+$"
KINDS = ("assign", "access", "hex", "random")
# Encodings by their characters, the narrowest first.
ENCODINGS = (
    (r"^[0-9]+$", "0123456789"),
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)
FALSE_SHARE = 0.01
LARGEST_DISTANCE = 16.0  # a random string is further off once in several hundred times
MOST_BITS = 200
# Natural strings: percent of each letter in running text, and how upper case, lower case, digits and signs follow each other.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1)
FOLLOWING = ((0.50, 0.40, 0.04, 0.06), (0.05, 0.83, 0.03, 0.09), (0.04, 0.06, 0.75, 0.15), (0.20, 0.50, 0.20, 0.10))
OTHER_LANGUAGES = 0.2  # share of letters taken as equally frequent
BLOCK = 256
SPAN = "array<struct<start: bigint, kind: int, end: bigint, value: string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK elements, so that no step copies more than one of them."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * BLOCK + 1, BLOCK))


def spans(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Place (code points, end exclusive) and captured value of each match, from the left.

    The parts between matches and the matches themselves add up to the places, within each
    block first and then over the blocks.
    """
    regex = F.lit(pattern)
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.cast("long").alias("start"), F.lit(kind).alias("kind"), end.cast("long").alias("end"), value.alias("value"))

    def add(done: Column, row: Column) -> Column:
        start = done["at"] + F.length(row["gap"])
        end = start + F.length(row["match"])
        return F.when(row["match"].isNull(), done).otherwise(F.struct(
            end.cast("long").alias("at"), F.concat(done["found"], F.array(span(start, end, row["value"]))).alias("found")))

    def append(done: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: span(s["start"] + done["at"], s["end"] + done["at"], s["value"]))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["found"], F.array(moved)).alias("found"))

    begin = lambda kind_of: F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind_of).alias("found"))
    within = let(rows, lambda r: F.transform(blocks(r), lambda block: F.aggregate(block, begin(SPAN), add)))
    return F.when(F.regexp_like(text, regex), F.flatten(F.aggregate(within, begin(f"array<{SPAN}>"), append)["found"])).otherwise(
        F.array().cast(SPAN))


def apart(found: Column, others: Column) -> Column:
    """The spans in `found` that overlap none of `others`; `found` is in order of place."""
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def of_block(row: Column, block: Column) -> Column:
        whole = F.struct(F.get(block, F.lit(0))["start"].alias("start"), F.array_max(F.transform(block, lambda s: s["end"])).alias("end"))
        near = let(whole, lambda w: F.filter(row["others"], lambda o: overlap(o, w)))
        return let(near, lambda n: F.filter(block, lambda s: ~F.exists(n, lambda o: overlap(o, s))))

    return let(F.struct(found.alias("found"), others.alias("others")),
               lambda row: F.flatten(F.transform(blocks(row["found"]), lambda block: of_block(row, block))))


def distance(value: Column) -> Column:
    """How far a string is from a random one of its encoding: the sum of three squared deviations."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    text = F.rtrim(value, F.lit("="))
    codes = F.filter(F.transform(F.split(text, ""), lambda c: F.instr(alphabet, c) - 1), lambda c: c >= 0)
    return F.transform(F.array(F.struct(codes.alias("x"), F.length(alphabet).alias("k"))), _battery)[0]


def _battery(row: Column) -> Column:
    x, k = row["x"], row["k"]
    n = F.size(x).cast("double")
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, b: a + b)
    squares = total(F.transform(F.array_distinct(x), lambda v: F.pow(F.size(F.filter(x, lambda c: c == v)).cast("double"), F.lit(2.0))))
    uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2.0 * (k - 1))
    following = F.slice(x, F.lit(2), F.size(x))
    before = F.slice(x, F.lit(1), F.size(x) - 1)
    high = lambda c: (2 * c >= k).cast("double")
    changes = total(F.zip_with(before, following, lambda a, b: F.abs(high(a) - high(b))))
    highs = total(F.transform(x, high))
    expected = 2 * highs * (n - highs) / n
    spread = expected * (expected - 1) / (n - 1)
    runs = F.when(spread > 0, (changes - expected) / F.sqrt(spread)).otherwise(F.lit(LARGEST_DISTANCE))
    mean = total(F.transform(x, lambda c: c.cast("double"))) / n
    variance = total(F.transform(x, lambda c: F.pow(c - mean, F.lit(2.0))))
    serial = F.when(variance > 0, total(F.zip_with(before, following, lambda a, b: (a - mean) * (b - mean))) / variance * F.sqrt(n))
    return (F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2.0)) + F.pow(runs, F.lit(2.0))
            + F.pow(F.coalesce(serial, F.lit(LARGEST_DISTANCE)), F.lit(2.0)))


def _costs() -> list[float]:
    """Bits of each symbol of the last encoding after each kind of symbol in a natural string."""
    letters = [(1 - OTHER_LANGUAGES) * x / sum(LETTERS) + OTHER_LANGUAGES / 26 for x in LETTERS]
    own = [*((0, x) for x in letters), *((1, x) for x in letters), *[(2, 1 / 10)] * 10, *[(3, 1 / 4)] * 4]
    return [-math.log2(row[kind] * share) for row in FOLLOWING for kind, share in own]


def evidence(value: Column) -> Column:
    """How many bits likelier a string is as a random one of its encoding than as a natural one."""
    symbols = ENCODINGS[-1][1]
    size = F.lit(math.log2(len(symbols)))
    for pattern, letters in reversed(ENCODINGS[:-1]):
        size = F.when(value.rlike(pattern), F.lit(math.log2(len(letters)))).otherwise(size)
    codes = F.filter(F.transform(F.split(F.rtrim(value, F.lit("=")), ""), lambda c: F.instr(F.lit(symbols), c) - 1), lambda c: c >= 0)
    costs = F.array(*map(F.lit, _costs()))
    kind = lambda c: F.when(c < 26, 0).when(c < 52, 1).when(c < 62, 2).otherwise(3)

    def bits(row: Column) -> Column:
        before = F.concat(F.array(F.lit(62)), F.slice(row["x"], F.lit(1), F.size(row["x"]) - 1))  # a string begins as after a sign
        each = F.zip_with(before, row["x"], lambda a, b: F.element_at(costs, (kind(a) * len(symbols) + b + 1).cast("int")) - row["size"])
        return F.aggregate(each, F.lit(0.0), lambda a, b: a + b) - math.log2(len(ENCODINGS))  # the encoding was chosen by the string

    return F.transform(F.array(F.struct(codes.alias("x"), size.alias("size"))), bits)[0]


def random_bits(value: Column) -> Column:
    """The evidence that a string is random; 0 if the tests say it isn't."""
    return F.when(distance(value) <= LARGEST_DISTANCE, F.greatest(evidence(value), F.lit(0.0))).otherwise(0.0)


def limit(docs: DataFrame, false_share: float = FALSE_SHARE) -> float:
    """The evidence from which long strings of these texts count as random."""
    values = F.array_distinct(F.regexp_extract_all(F.col("text"), F.lit(CANDIDATE), F.lit(0)))
    rows = docs.select(F.explode(values).alias("value")).where(~F.col("value").rlike(WORD))
    steps = rows.groupBy(F.floor(F.least(random_bits(F.col("value")), F.lit(MOST_BITS))).cast("int").alias("bits")).count()
    counts = {r["bits"]: r["count"] for r in steps.collect()}  # MOST_BITS + 1 rows at most
    total, found, best = sum(counts.values()), 0, float(MOST_BITS)
    for bits in range(MOST_BITS, 0, -1):
        found += counts.get(bits, 0)
        if found and total * 2.0**-bits <= false_share * found:
            best = float(bits)
    return best


def find(text: Column, random_limit: float) -> Column:
    """All findings in a text by place, then kind. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    assign = F.filter(spans(text, ASSIGN, 0, group=2), lambda s: F.length(s["value"]) >= 6)
    base = F.concat(assign, spans(text, ACCESS, 1), spans(text, HEX, 2))
    candidates = F.filter(spans(text, CANDIDATE, 3), lambda s: ~s["value"].rlike(WORD))
    random = F.filter(candidates, lambda s: random_bits(s["value"]) >= random_limit)
    return let(base, lambda b: F.array_sort(F.concat(b, apart(random, b))))


def scan(docs: DataFrame, random_limit: float | None = None) -> DataFrame:
    """`docs` with `secrets`, the findings in `text`; the limit comes from the same texts by default.

    Columns of `docs` stay as they are, but for one named secrets. Null and empty texts have no
    findings.
    """
    random_limit = limit(docs) if random_limit is None else random_limit
    return docs.withColumn("secrets", find(F.col("text"), random_limit))


def written(found: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(text: Column, found: Column, mark: str = "[SECRET]") -> Column:
    """The text with each finding, or run of overlapping ones, replaced by a mark."""
    state = lambda at, done: F.struct(at.cast("long").alias("at"), done.alias("done"))
    part = lambda string, start, length: F.substring(string, (start + 1).cast("int"), length.cast("int"))

    def of_block(before: Column, block: Column) -> Column:
        end = F.greatest(before["at"], F.array_max(F.transform(block, lambda s: s["end"])))

        def replace(piece: Column) -> Column:  # the text from the block before to the end of this one
            return F.aggregate(block, state(before["at"], F.lit("")), lambda now, s: F.when(
                s["start"] < now["at"], state(F.greatest(now["at"], s["end"]), now["done"])).otherwise(
                state(s["end"], F.concat(now["done"], part(piece, now["at"] - before["at"], s["start"] - now["at"]), F.lit(mark)))))

        return let(let(part(text, before["at"], end - before["at"]), replace), lambda now: state(now["at"], F.concat(before["done"], now["done"])))

    cut = F.aggregate(blocks(found), state(F.lit(0), F.lit("")), of_block)
    return F.when(F.size(found) == 0, text).otherwise(let(cut, lambda c: F.concat(c["done"], part(text, c["at"], F.length(text)))))
