"""Which documents are near copies: an exact similarity join on word shingles.

Two texts are linked if their sets of five-word shingles have a Jaccard similarity of 0.8
or more; documents connected by links form a component. Sets are put in one order, about the
rarest tokens first, and documents looked up by a prefix of theirs. A prefix that leaves out fewer tokens than two
similar sets must share, less one, contains a shared one; each token more makes for one
more that must be shared. Documents in crowded places get longer prefixes, so that chance
matches no longer reach verification.

Three things keep the work near linear. A document can only be linked if four fifths of its
shingles occur elsewhere, which is counted for all documents first. Equal sets are one
candidate. And candidates of a token are compared with one leader before they are compared
with each other, which then is only necessary between components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshift.llm import words
from snapshift.llm.components import components
from snapshift.llm.reduction import may_match
from snapshift.llm.scratch import SMALL_BATCH, stage

SHINGLE = 5
PERCENT = 80
BLOCK = 1 << 20  # shingles whose common ones a task counts at once
SLOTS = 1 << 18  # that tokens are counted in to put rare ones first
SAMPLE = 8  # tokens of a document from which crowding is estimated
SKETCH = 8  # 64-bit words of a set's sketch
LEADER_ROUNDS = 2
SENT = ("part int, block bigint, doc_ids array<bigint>, sizes array<bigint>, digests_a array<bigint>, "
        "digests_b array<bigint>, keys array<int>, owners array<int>")
COUNTED = ("block bigint, doc_ids array<bigint>, sizes array<bigint>, digests_a array<bigint>, "
           "digests_b array<bigint>, owners array<int>")
PROFILE = "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, shared bigint"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, texts, text number, shingle) of a slice; the pairs are different and sorted."""
    for part in words.slices(texts, fold_case=True):
        yield part.first, part.texts, *words.distinct(*words.shingles(part, SHINGLE))


def digests(docs: np.ndarray, tokens: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each text's set."""
    bounds = np.searchsorted(docs, np.arange(texts + 1))
    sums = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (words.mix(tokens), words.mix(tokens + np.uint64(97))))
    return tuple((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)


def sketches(docs: np.ndarray, tokens: np.ndarray, texts: int) -> pa.Array:
    """Each set's sketch: for every bit, whether an odd number of its tokens fall on it.

    A token in only one of two sets changes one bit, so two sketches differ in no more bits
    than the sets do in tokens.
    """
    bit = words.mix(tokens + np.uint64(193)) % np.uint64(64 * SKETCH)
    bits = np.zeros(texts * SKETCH, np.uint64)
    np.bitwise_xor.at(bits, docs * SKETCH + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(np.arange(texts + 1) * SKETCH, pa.int32()), pa.array(bits.view(np.int64)))


def profiles(docs: DataFrame) -> DataFrame:
    """Each document's set size and digest, and about how many of its shingles other documents have.

    Tasks send each different shingle of a block of documents once, with its document if it has only
    one there; so a shingle that all documents share takes no more room than others.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for first, texts, docs, tokens in shingle_sets(batch.column("text")):
                ids = batch.column("doc_id")[first : first + texts].to_numpy(zero_copy_only=False).astype(np.int64)
                waiting.append((ids, np.bincount(docs, minlength=texts), *digests(docs, tokens, texts), docs.astype(np.int32), tokens))
                size += len(tokens)
                if size >= BLOCK:
                    yield _block(block, waiting, parts)
                    block, waiting, size = block + 1, [], 0
        if waiting:
            yield _block(block, waiting, parts)

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col("text").cast("string"))
    return (rows.mapInArrow(send, SENT).groupBy("part").applyInArrow(_count_shared, COUNTED)
            .groupBy("block").applyInArrow(_profiles, PROFILE))


def _block(block: int, waiting: list[tuple[np.ndarray, ...]], parts: int) -> pa.RecordBatch:
    """One row with the block's documents, then one per part of the shingles. Takes them out of `waiting`.

    That holds ids, set sizes and both digests of documents, then the document and value of each shingle.
    """
    before = np.cumsum([0, *(len(own[0]) for own in waiting)], dtype=np.int32)
    doc_ids, sizes, a, b = (np.concatenate([own[i] for own in waiting]) for i in range(4))
    docs = np.concatenate([own[4] + n for own, n in zip(waiting, before, strict=False)])
    tokens = np.concatenate([own[5] for own in waiting])
    waiting.clear()
    order = words.order(tokens)
    tokens, docs = tokens[order], docs[order]
    first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])[: len(tokens)])
    times = np.diff(np.append(first, len(tokens)))
    # Shingles of several documents belong to none (-1) and are counted here.
    common = docs[np.repeat(times > 1, times)]
    owners = np.where(times > 1, np.int32(-1), docs[first])
    different = tokens[first]
    del tokens, docs, first, times
    part = different % np.uint64(parts)
    keys = (different // np.uint64(parts)).astype(np.uint32).view(np.int32)
    order = words.order(part << np.uint64(32) | (owners + 1).astype(np.uint64))
    bounds = np.concatenate([[0, 0], np.searchsorted(part[order], np.arange(1, parts + 1, dtype=np.uint64))])
    lists = lambda x: pa.array([x, *[None] * parts], pa.list_(pa.int64()))
    ragged = lambda x: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x))
    shared = pa.array([common], pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays(
        [pa.array([-1 - block % parts, *range(parts)], pa.int32()), pa.array(np.full(parts + 1, block)),
         lists(doc_ids), lists(sizes), lists(a), lists(b), ragged(keys[order]),
         pa.concat_arrays([shared, ragged(owners[order])[1:]])],
        ["part", "block", "doc_ids", "sizes", "digests_a", "digests_b", "keys", "owners"])


def _count_shared(rows: pa.Table) -> pa.Table:
    """For each block, the document of each of its shingles that other blocks have too."""
    if rows["part"][0].as_py() < 0:
        return rows.select(["block", "doc_ids", "sizes", "digests_a", "digests_b", "owners"])
    keys, owners = (rows[c].combine_chunks() for c in ("keys", "owners"))
    sizes = np.diff(keys.offsets.to_numpy())
    key, owner = keys.flatten().to_numpy(), owners.flatten().to_numpy()
    order = np.argsort(key, kind="stable")
    equal = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    again &= owner >= 0
    at = np.searchsorted(np.flatnonzero(again), np.concatenate([[0], np.cumsum(sizes)]))
    none = pa.nulls(len(rows), pa.list_(pa.int64()))
    return pa.table([rows["block"], none, none, none, none,
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(owner[again]))],
                    names=["block", "doc_ids", "sizes", "digests_a", "digests_b", "owners"])


def _profiles(rows: pa.Table) -> pa.Table:
    head = next(i for i, x in enumerate(rows["doc_ids"]) if x.is_valid)
    doc_ids, sizes, a, b = (rows[c][head].values for c in ("doc_ids", "sizes", "digests_a", "digests_b"))
    shared = np.bincount(rows["owners"].combine_chunks().flatten().to_numpy(), minlength=len(doc_ids))
    return pa.table([doc_ids, sizes, a, b, pa.array(shared)], names=["doc_id", "n_shingles", "digest_a", "digest_b", "shared"])


def candidate_sets(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The sorted shingles of each candidate (doc_id, digests and own), as rep, n, own, sketch and tokens."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts, docs, tokens in shingle_sets(batch.column("text")):
                own = batch.slice(first, texts)
                bounds = np.searchsorted(docs, np.arange(texts + 1))
                a, b = digests(docs, tokens, texts)
                meant = (own.column("digest_a").to_numpy() == a) & (own.column("digest_b").to_numpy() == b)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array(np.diff(bounds)), own.column("own"), sketches(docs, tokens, texts),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens.view(np.int64)))],
                    ["rep", "n", "own", "sketch", "tokens"]).filter(pa.array(meant))

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col("text").cast("string"))
    texts = may_match(texts, "doc_id", candidates.select("doc_id"))
    return (texts.join(candidates, "doc_id").select("doc_id", "digest_a", "digest_b", "own", "text")
            .mapInArrow(sets, "rep bigint, n bigint, own bigint, sketch array<bigint>, tokens array<bigint>"))


def rare_first(sets: DataFrame) -> DataFrame:
    """`sets` with their tokens in one order for all, in which those of many sets come late.

    Tokens are counted by hash in a table of fixed size. Tokens that share a slot may come too late,
    which costs time but no match. A passage that many texts quote is thus kept out of prefixes.
    """
    slot = lambda tokens: words.mix(tokens.view(np.uint64)) % np.uint64(SLOTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(slot(batch.column("tokens").flatten().to_numpy()).astype(np.int64), minlength=SLOTS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["slot", "times"])

    counts = sets.select("tokens").mapInArrow(count, "slot bigint, times bigint").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    level = np.zeros(SLOTS, np.uint8)
    level[counts["slot"].to_numpy()] = np.log2(counts["times"].to_numpy())
    sent = sets.sparkSession.sparkContext.broadcast(level)

    @F.arrow_udf("array<bigint>")
    def ordered(tokens: pa.Array) -> pa.Array:
        flat, sizes = tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy()
        order = np.lexsort((flat, sent.value[slot(flat)], np.repeat(np.arange(len(sizes)), sizes)))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat[order]))

    return sets.withColumn("tokens", ordered("tokens"))


def postings(sets: DataFrame) -> DataFrame:
    """(token, rep, n, own, sketch, least) for each token that several sets have in their prefixes; `least` must be shared.

    That number grows with how many sets have the first few tokens of the prefix.
    """
    first = sets.select("rep", F.explode(F.slice("tokens", 1, SAMPLE)).alias("token"))
    crowd = first.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    least = first.join(crowd, "token").groupBy("rep").agg((1 + F.floor(F.sum(F.log2("sets")) / SAMPLE)).cast("int").alias("least"))
    rows = sets.join(least, "rep", "left").withColumn("least", F.least(F.coalesce("least", F.lit(1)), F.ceil(F.col("n") * PERCENT / 100)).cast("int"))
    length = (F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + F.col("least")).cast("int")
    tokens = rows.select(F.explode(F.slice("tokens", F.lit(1), length)).alias("token"), "rep", "n", "own", "sketch", "least")
    return tokens.join(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").drop("sets"), "token")


def _matching(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) that share enough of their prefixes, with the number of tokens shared there.

    Takes one row per shared token: a, b, and n, own, sketch and least of both. Shingles that no other text has
    can't be shared, and sets differ at least as much as their sketches; this rules out most pairs of copies with many
    edits at once. In the order of tokens, the pair
    has no shared token before the end of the prefix that ends first but these. After it, that set
    has as many tokens as its prefix leaves out, so the rest of the necessary overlap must be here.
    """
    most = F.least(F.col("n_a") - F.col("own_a"), F.col("n_b") - F.col("own_b"))
    apart = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH))
    near = ((100 * most >= PERCENT * (F.col("n_a") + F.col("n_b") - most))
            & ((100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("n_a") + F.col("n_b"))))
    rest = lambda side: F.ceil(F.col(f"n_{side}") * PERCENT / 100) - F.col(f"least_{side}")
    needed = PERCENT * (F.col("n_a") + F.col("n_b")) / (100 + PERCENT) - F.greatest(rest("a"), rest("b"))
    return (pairs.where(near).groupBy("a", "b").agg(F.count("*").alias("found"), F.min(F.greatest(needed, F.least("least_a", "least_b"))).alias("needed"))
            .where(F.col("found") >= F.col("needed") - 1e-6).drop("needed"))


def _both(a: str, b: str) -> list[Column]:
    """What `_matching` needs of both sides of a pair."""
    return [F.col(f"{side}.{c}").alias(f"{c}_{end}") for c in ("n", "own", "sketch", "least") for side, end in ((a, "a"), (b, "b"))]


def leader_pairs(rows: DataFrame, round_number: int) -> DataFrame:
    """Each candidate (with comp) and, of its tokens' leaders in other components, the likeliest.

    The first leader is the text with the fewest shingles of its own: of many edited copies, the one
    nearest to the original, and so to all others. Later ones are chosen at random.
    """
    rank = F.col("own") / F.col("n") if round_number == 0 else F.lit(0.0)
    leader = rows.groupBy("token").agg(F.min(F.struct(rank, F.xxhash64("rep", F.lit(round_number)), "rep", "comp", "n", "own", "sketch", "least")).alias("l"),
                                       F.min("comp").alias("low"), F.max("comp").alias("high")).where("low < high")
    pairs = rows.alias("x").join(leader, "token").where(F.col("x.comp") != F.col("l.comp")).select(
        F.col("x.rep").alias("a"), F.col("l.rep").alias("b"), *_both("x", "l"))
    return _matching(pairs).groupBy("a").agg(F.max(F.struct("found", "b"))["b"].alias("b"))


def remaining_pairs(rows: DataFrame) -> DataFrame:
    """All candidate pairs between components.

    A token's most frequent component is only met with the others, never with itself.
    """
    per_component = rows.groupBy("token", "comp").agg(F.count("*").alias("sets"))
    main = per_component.groupBy("token").agg(F.max(F.struct("sets", "comp"))["comp"].alias("main"), F.count("*").alias("comps")).where("comps > 1")
    others = rows.join(main, "token").where("comp != main")
    a, b = rows.alias("x"), others.alias("y")
    # Two sets outside the main component meet twice; one of the two counts.
    once = (F.col("x.comp") == F.col("y.main")) | (F.col("x.rep") < F.col("y.rep"))
    pairs = a.join(b, F.col("x.token") == F.col("y.token")).where((F.col("x.comp") != F.col("y.comp")) & once).select(
        F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b"), *_both("x", "y"))
    return _matching(pairs).select("a", "b")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    side = lambda name: may_match(sets, "rep", pairs.select(name)).select(F.col("rep").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similar = 100 * both >= PERCENT * (F.size("tokens_a") + F.size("tokens_b") - both)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b")


def near_copies(docs: DataFrame) -> DataFrame:
    """Every document with its set size and the smallest doc_id of its component.

    `docs` needs doc_id and text; other columns are ignored. Letters A to Z count in either case. A
    text of one to four words has all of them as its one shingle. Null texts and texts without words
    have none and are linked with nothing. Repeated rows stay, in one component. A null id is
    smaller than all others. Returns doc_id, n_shingles, component_id.
    """
    profile = stage(profiles(docs), "profiles", batch_bytes=SMALL_BATCH)
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = profile.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("rep"), F.max("shared").alias("shared"))
    candidates = classes.where(100 * F.col("shared") >= PERCENT * F.col("n_shingles"))
    sets = stage(candidate_sets(docs, candidates.select(F.col("rep").alias("doc_id"), "digest_a", "digest_b", (F.col("n_shingles") - F.col("shared")).alias("own"))), "sets", batch_bytes=SMALL_BATCH)
    rows = stage(postings(rare_first(sets)), "postings", batch_bytes=SMALL_BATCH)
    links = None
    for round_number in range(LEADER_ROUNDS + 1):
        placed = (rows.join(components(links), F.col("rep") == F.col("id"), "left").drop("id") if links is not None
                  else rows.withColumn("comp", F.lit(None).cast("long"))).withColumn("comp", F.coalesce("comp", "rep"))
        pairs = leader_pairs(placed, round_number) if round_number < LEADER_ROUNDS else remaining_pairs(placed)
        new = stage(verified(stage(pairs, "pairs"), sets), "links")
        links = new if links is None else links.union(new)
    named = classes.join(components(links), F.col("rep") == F.col("id"), "left").select(*digest, F.coalesce("comp", "rep").alias("comp"))
    known = lambda c: F.nullif(c, F.lit(-(2**63)))
    return profile.join(named, digest, "left").select(
        known(F.col("doc_id")).alias("doc_id"), "n_shingles", known(F.coalesce("comp", "doc_id")).alias("component_id"))
