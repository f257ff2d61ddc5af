"""Mix the sources of a corpus to target weights.

The words of each source form one stream, cut into blocks of fixed length. The mix is a
sequence of output shards with equally many slots. Each shard draws how many of its slots
go to each source; the slots of a source are numbered through all shards and mapped to
its blocks by a pseudorandom permutation, a new one for each pass over the source; slots
and blocks meet in a join on (source, block). DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.tables import kept

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which the running word count of a source is split.
STREAM_PARTS = 4096
SHARD_SLOTS = 1024
SHUFFLE_ROUNDS = 12
#: Column that tells rows apart whose doc_id is null or repeated.
ROW = "row_key"


@dataclass(frozen=True)
class Mix:
    """``documents``: doc_id, size, source_no, start, row key; ``sources``: one row per
    source with its target; ``plan``: shard, source_no, slot, block."""

    documents: DataFrame
    sources: DataFrame
    plan: DataFrame
    block_words: int


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, written together so that every later read agrees."""
    return kept(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share the words of the whole corpus out over its sources.

    ``sizes(source, size)``. Sources in code point order, null last, weigh 1, 2, 3,
    repeating. No target exceeds ``max_repeats`` times the words its source has; what is
    cut off goes to the others by weight. Returns ``source, source_no, source_size,
    target``: one row per source, so its windows see only that many rows.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(in_order))
        .withColumn("weight", F.expr("(source_no - 1) % 3 + 1"))
        .withColumn("most", max_repeats * F.col("source_size"))
        .withColumn("room", F.col("most") / F.col("weight")))
    # By growing room: all sources before one are full; level is what each unit of weight
    # of the rest gets then. The first source with room for its level fixes it.
    everything = Window.partitionBy()
    levels = (
        sources
        .withColumn("full", F.sum("most").over(by_room) - F.col("most"))
        .withColumn("rest", F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("full")) / F.col("rest"))
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("room"), F.col("level")),
                                      F.when(F.col("level") <= F.col("room"), F.col("room"))).over(everything)))
    return levels.select(
        "source", "source_no", "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def _row_key(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == ROW]


def _streams(sizes: DataFrame) -> DataFrame:
    """Add ``start``, the words of the source before each document, without one task per source."""
    parts = Window.partitionBy("source_no", "part").orderBy("doc_id", "row_hash")
    in_part = (
        sizes.withColumn("part", F.pmod(F.xxhash64("doc_id", "row_hash"), F.lit(STREAM_PARTS)))
        .withColumn("row_no", F.row_number().over(parts))
        .withColumn("before", F.sum("size").over(parts.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    totals = (
        sizes.groupBy("source_no", F.pmod(F.xxhash64("doc_id", "row_hash"), F.lit(STREAM_PARTS)).alias("part"))
        .agg(F.sum("size").alias("words"))
        .withColumn("part_start", F.sum("words").over(
            Window.partitionBy("source_no").orderBy("part")) - F.col("words")))
    return in_part.join(totals.drop("words"), ["source_no", "part"]).select(
        "doc_id", *_row_key(sizes), "size", "source_no", "part", "row_no", (F.col("part_start") + F.col("before")).alias("start"))


def _unit(*cols: Column) -> Column:
    """A reproducible draw from [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def _permuted(slots: DataFrame, seed: int) -> DataFrame:
    """Map ``turn`` in [0, blocks) to ``block`` in the same range, one to one.

    A swap-or-not shuffle: each round pairs every index with the one mirrored at a
    random point and swaps the pair by a random bit, which permutes any range exactly.
    """
    key = [F.lit(seed), F.col("source_no"), F.col("epoch")]
    slots = slots.withColumn("block", F.col("turn"))
    for i in range(SHUFFLE_ROUNDS):
        mirror = F.pmod(F.xxhash64(*key, F.lit(i)), F.col("blocks")) - F.col("block")
        slots = slots.withColumn("other", F.pmod(mirror, F.col("blocks")))
        swap = F.xxhash64(*key, F.lit(i), F.greatest("block", "other")).bitwiseAND(F.lit(1)) == 1
        slots = slots.withColumn("block", F.when(swap, F.col("other")).otherwise(F.col("block")))
    return slots.drop("other")


def plan_mix(sources: DataFrame, block_words: int, max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Fill the slots of every output shard: ``shard, source_no, slot, block``.

    A shard gives each source the whole part of its expected slots and draws the rest
    from a multinomial over the remainders, so shares are random but close in each shard.
    """
    everything, in_order = Window.partitionBy(), Window.orderBy("source_no")
    shares = (
        sources.filter("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("wanted", F.col("target") * F.col("blocks") / F.col("source_size"))
        .withColumn("all_slots", F.sum("wanted").over(everything))
        .withColumn("shards", F.greatest(F.lit(1), F.round(F.col("all_slots") / SHARD_SLOTS)).cast("long"))
        .withColumn("slots", F.ceil(F.col("all_slots") / F.col("shards") - 1e-9))
        .withColumn("expected", F.col("slots") * F.col("wanted") / F.col("all_slots"))
        .withColumn("sure", F.floor("expected"))
        .withColumn("open", F.col("slots") - F.sum("sure").over(everything))
        .withColumn("high", F.sum(F.col("expected") - F.col("sure")).over(in_order))
        .withColumn("low", F.col("high") - (F.col("expected") - F.col("sure")))
        .withColumn("total", F.sum(F.col("expected") - F.col("sure")).over(everything)))
    # The shards of a source come in two steps, so that no row holds a long list.
    shards = (
        shares.withColumn("thousand", F.explode(F.expr("sequence(0L, (shards - 1) div 1000)")))
        .repartition("source_no", "thousand")
        .withColumn("shard", F.explode(F.expr(
            "sequence(thousand * 1000, least(shards, (thousand + 1) * 1000) - 1)"))))
    draws = F.when(F.col("open") > 0, F.expr("sequence(1L, open)")).otherwise(F.array().cast("array<bigint>"))
    last = F.col("high") >= F.col("total") - 1e-9
    drawn = F.size(F.filter(draws, lambda i: (
        (_unit(F.lit(seed), F.col("shard"), i) * F.col("total") >= F.col("low"))
        & (last | (_unit(F.lit(seed), F.col("shard"), i) * F.col("total") < F.col("high"))))))
    counts = shards.select("shard", "source_no", "blocks", (F.col("sure") + drawn).alias("n"))
    numbered = counts.withColumn("first", F.sum("n").over(
        Window.partitionBy("source_no").orderBy("shard")) - F.col("n")).filter("n > 0")
    slots = (
        numbered.select("shard", "source_no", "blocks", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
        .withColumn("epoch", F.expr("slot div blocks")).withColumn("turn", F.expr("slot % blocks"))
        .filter(F.col("epoch") < max_repeats))
    return _permuted(slots, seed).select("shard", "source_no", "slot", "block")


def mix_sources(docs: DataFrame, block_words: int = 64, max_repeats: int = 3, seed: int = 7) -> Mix:
    """Plan the mix of ``docs(doc_id, text, source)``.

    A null text has no words and a null source is a source. Copies of a row are separate
    documents. Equal input gives an equal mix, however it is partitioned.
    """
    sized = kept(docs.select(
        "doc_id", *_row_key(docs), "source", F.xxhash64("text").alias("row_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    sources = kept(source_targets(sized, max_repeats), "source-targets")
    numbered = sized.join(sources.select(F.col("source").alias("of"), "source_no"), F.col("source").eqNullSafe(F.col("of")))
    return Mix(kept(_streams(numbered), "source-streams"), sources,
               kept(plan_mix(sources, block_words, max_repeats, seed), "mix-plan"), block_words)


def _block_takes(mix: Mix) -> DataFrame:
    """Per document and block that it has words in: ``words`` of it there and how often they are ``taken``."""
    size = mix.block_words
    spans = mix.documents.filter("size > 0").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {size}, (start + size - 1) div {size})")))
    takes = mix.plan.groupBy("source_no", "block").agg(F.count("*").alias("taken"))
    return spans.join(takes, ["source_no", "block"]).withColumn(
        "words", F.least(F.expr("start + size"), F.expr(f"(block + 1) * {size}"))
        - F.greatest(F.col("start"), F.expr(f"block * {size}")))


def taken_words(mix: Mix) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document in the mix."""
    row = ["source_no", "part", "row_no"]
    taken = _block_takes(mix).groupBy(*row).agg(F.sum(F.col("taken") * F.col("words")).alias("taken"))
    return (
        mix.documents.join(taken, row, "left").join(mix.sources, "source_no")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mix as documents: copy n of a document has the blocks taken at least n times.

    ``docs`` comes from ``numbered``, as do the documents that ``mix`` was planned for, so
    that each row gets its own blocks whatever its doc_id. Columns are those of ``docs``;
    ``text`` keeps the white space between the words it takes and ``n_chars``, where there
    is one, its length.
    Documents of which the mix takes nothing are left out.
    """
    size = mix.block_words
    takes = (
        _block_takes(mix).groupBy(ROW, "start")
        .agg(F.sort_array(F.collect_list(F.struct("block", "taken"))).alias("blocks"))
        .withColumn("copy", F.explode(F.expr("sequence(1L, array_max(blocks.taken))"))))
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.expr(f"""array_join(transform(filter(blocks, b -> b.taken >= copy), b -> array_join(slice(
        pieces, int(greatest(b.block * {size} - start, 0L) + 1),
        int((b.block + 1) * {size} - greatest(b.block * {size}, start))), '')), '')""")
    mixed = (
        docs.withColumn("pieces", pieces).join(takes, ROW)
        .withColumn("text", cut))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
