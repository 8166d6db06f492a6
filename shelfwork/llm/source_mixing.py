"""Mixing sources to target weights out of fixed-length blocks of words.

Every source's documents are laid end to end and cut into blocks of (nearly) equal
length. The mix is a sequence of slots, dealt into output shards: every slot draws its shard
from seeded random numbers, so a shard's numbers of slots by source are a multinomial draw,
held to the sources' totals. The n-th slot of a source takes the block that the source's own
pseudorandom permutation gives for n, so every block is used once before any is used again.
Slots and blocks meet in a join on the block's index.

Targets: the sources share ``oversample`` times all words by their weights; a
target stops at ``repeats`` times its source's size and the excess is shared again
by weight among the others, until none is above. A source's last slot is cut
short, so that its taken words match its target to within a word or two.

Null texts and texts without words have size 0 and are never taken. Documents
without a source form a source of their own. All choices are functions of the rows
and the seed, so reruns agree; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A source is laid out in this many groups of documents, each ordered on its own.
LAYOUT_GROUPS = 1024
#: Slots that one row of the deal table covers.
_PAGE = 1 << 16
#: A block index moves by one of these primes; their product exceeds any block count.
_STEPS = (1000003, 1000033, 1000037)


def _permuted(index: Column, size: Column, salt: Column) -> Column:
    """A pseudorandom permutation of 0..size-1, different for each salt."""
    step = F.lit(1)
    for prime in reversed(_STEPS):
        step = F.when(size % prime != 0, F.lit(prime)).otherwise(step)
    shift = F.pmod(F.xxhash64(salt), size)
    scattered = F.pmod(index * (step % size) + shift, size)
    half = F.floor((size + 1) / 2)  # a second step on the folded order breaks up the even spacing
    folded = F.when(scattered % 2 == 0, scattered / 2).otherwise(half + (scattered - 1) / 2).cast("long")
    return F.pmod(folded * (step % size) + F.pmod(F.xxhash64(salt, F.lit(1)), size), size)


def layout(docs: DataFrame, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Documents with their size and first word's place in their source, and the sources' sizes."""
    sized = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(LAYOUT_GROUPS))),
        "document-sizes",
    )
    groups = sized.groupBy("source", "_group").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_base", F.coalesce(F.sum("_words").over(before), F.lit(0))).drop("_words")
    inside = Window.partitionBy("source", "_group").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    groups = groups.withColumnsRenamed({"source": "_source", "_group": "_g"})
    placed = placed.join(groups, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_g")))
    placed = placed.select("doc_id", "source", "size", (F.col("_base") + F.col("_inner")).alias("start"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return placed, sources.withColumn("blocks", F.ceil(F.col("source_size") / block_words))


def targets(sources: DataFrame, weights: tuple[int, ...], oversample: float, repeats: int) -> DataFrame:
    """Each source's target in words (one row per source, so one task orders them)."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("_weight", weight.cast("double")).withColumn("_cap", (repeats * F.col("source_size")).cast("double"))
    by_need = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(oversample))
    levelled = ranked.withColumn("_level", (total - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / F.sum("_weight").over(rest))
    fits = F.col("_level") * F.col("_weight") <= F.col("_cap")
    level = F.min(F.when(fits, F.struct(F.col("_cap") / F.col("_weight"), F.col("_level").alias("level")))).over(everything)["level"]
    return levelled.withColumn("target", F.least("_cap", F.coalesce(level * F.col("_weight"), F.col("_cap")))).drop("_weight", "_cap", "_level")


def deal(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """The mix as slots: shard, position, source, block index, and the part of the block that is used.

    A shard has ``shard_slots`` slots on average.
    """
    spark = sources.sparkSession
    exact = F.col("target") * F.col("blocks") / F.col("source_size")
    decks = sources.where("target > 0").withColumn("_slots", F.ceil(F.round(exact, 9))).withColumn("_exact", exact)
    order = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    decks = stored(decks.withColumn("_first", F.coalesce(F.sum("_slots").over(order), F.lit(0))), "source-decks")
    total = decks.agg(F.coalesce(F.sum("_slots"), F.lit(0))).first()[0]
    shards = F.lit(max(1, -(-total // shard_slots)))
    slots = spark.range(total).withColumn("_page", F.floor(F.col("id") / _PAGE)).withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed)), shards))
    pages = decks.withColumn("_page", F.explode(F.sequence(F.floor(F.col("_first") / _PAGE), F.floor((F.col("_first") + F.col("_slots") - 1) / _PAGE))))
    dealt = slots.join(pages, "_page").where((F.col("id") >= F.col("_first")) & (F.col("id") < F.col("_first") + F.col("_slots")))
    turn = F.col("id") - F.col("_first")
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id")
    return dealt.select(
        "shard", (F.row_number().over(shuffled) - 1).cast("long").alias("position"), "source",
        _permuted(turn % F.col("blocks"), F.col("blocks"), F.concat_ws(":", F.lit(str(seed)), "source")).alias("block"),
        F.least(F.lit(1.0), F.col("_exact") - turn).alias("part"),
    )


def _pieces(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document cut at its source's block borders: pieces ``[from, to)`` in words of the source."""
    size = sources.select(F.col("source").alias("_source"), "source_size", "blocks")
    docs = placed.where("size > 0").join(size, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # The first ``longer`` blocks have one word more than the others.
    short, longer = F.expr("source_size div blocks"), F.col("source_size") % F.col("blocks")

    def block_of(word: Column) -> Column:
        past = word - longer * (short + 1)
        return F.when(past < 0, F.floor(word / (short + 1))).otherwise(longer + F.floor(past / short))

    last = F.col("start") + F.col("size") - 1
    cut = docs.withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(last))))
    border = lambda b: b * short + F.least(b, longer)
    return cut.withColumns({
        "_block_from": border(F.col("block")), "_block_to": border(F.col("block") + 1),
    }).withColumns({
        "from": F.greatest("start", "_block_from"), "to": F.least(F.col("start") + F.col("size"), F.col("_block_to")),
    })


def mixture(docs: DataFrame, weights=(5, 2, 1), oversample=1.5, repeats=2, block_words=256, shard_slots=4096, seed=1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sizes, the sources' targets, and the mix.

    The mix has one row per slot and document piece: shard, position, the document with its
    place in its source (``start``), and the words ``[first, first + words)`` that the slot takes of it.
    """
    placed, sources = layout(docs, block_words)
    placed = stored(placed, "document-layout")
    sources = stored(targets(sources, weights, oversample, repeats), "source-targets")
    slots = deal(sources, shard_slots, seed).withColumnRenamed("source", "_slot_source")
    pieces = _pieces(placed, sources).withColumnRenamed("block", "_block")
    met = pieces.join(slots, F.col("source").eqNullSafe(F.col("_slot_source")) & (F.col("_block") == F.col("block")))
    used_to = F.col("_block_from") + F.round((F.col("_block_to") - F.col("_block_from")) * F.col("part")).cast("long")
    words = F.least(F.col("to"), used_to) - F.col("from")
    mix = met.withColumn("words", words).where("words > 0").select("shard", "position", "doc_id", "source", "start", (F.col("from") - F.col("start")).alias("first"), "words")
    return placed, sources, mix


def mixing_report(docs: DataFrame, **options) -> DataFrame:
    """For every document: its size, its source's size and target, and the words that the mix takes of it."""
    placed, sources, mix = mixture(docs, **options)
    taken = mix.groupBy(F.col("source").alias("_source"), F.col("start").alias("_start")).agg(F.sum("words").alias("_taken"))
    own = F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0)
    size = sources.select(F.col("source").alias("_of"), "source_size", "target")
    rows = placed.join(taken, own, "left").join(size, F.col("source").eqNullSafe(F.col("_of")))
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` (all columns) with ``text`` cut to what a slot takes of it.

    ``shard``, ``position`` and ``first`` (the first word's place in the document) order the
    pieces, and replace columns of these names. Each document needs an id of its own; a null id
    takes no part.
    """
    _, _, mix = mixture(docs.where("doc_id is not null"), **options)
    pieces = mix.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("shard", "position", "first", "words")).alias("_pieces"))

    def cut(words: Column) -> Column:
        part = lambda p: F.array_join(F.slice(words, p["first"].cast("int") + 1, p["words"].cast("int")), " ")
        return F.transform("_pieces", lambda p: F.struct(part(p).alias("text"), p["shard"].alias("shard"), p["position"].alias("position"), p["first"].alias("first")))

    # The words are bound once for all pieces of a document.
    words = F.array(F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)))
    taken = docs.join(pieces, F.col("doc_id") == F.col("_id")).withColumn("_piece", F.explode(F.flatten(F.transform(words, cut))))
    own = ("shard", "position", "first")
    kept = [F.col("_piece.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in own]
    return taken.select(*kept, "_piece.shard", "_piece.position", "_piece.first")
