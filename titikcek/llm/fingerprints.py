"""Document fingerprints that tell how much two versions share.

A fingerprint is an invertible Bloom lookup sketch: each passage of a text (up to a full stop,
question mark, exclamation mark or line end) is hashed, and the hash is added to one cell
in each of three rows of cells. A cell keeps how many hashes it got, and the exclusive or of the hashes and of
their checks. Subtracting the sketches of two versions cancels what they share. What is left is recovered by
peeling: a cell that holds a single hash gives it away, it is taken out of its two other cells, and so on.
Pairs of versions that differ by more than a sketch can hold are tried again with larger sketches until all are peeled.

Cells are rows of a table, and each peeling step is a grouped sum over them. All cells of a
pair stay in one partition, so the steps of an attempt need a single shuffle of hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titikcek.llm.tables import written
from titikcek.session import read_table

#: Cells in each of the three rows of a fingerprint.
SLOTS = 8
#: Peeling steps of an attempt; each looks at one of the three rows.
STEPS = 9
#: Neighbouring documents that are ordered together, on average, and groups of them at most.
GROUP_DOCUMENTS = 2000
MOST_GROUPS = 4096

#: Cell number that counts the recovered hashes of a pair.
_FOUND = -1


def passage_hashes(text: Column) -> Column:
    """Distinct hashes of the passages of a text; blank ones do not count, and null has none."""
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), r"[.!?\n]"), lambda x: F.trim(x) != "")
    return F.array_distinct(F.transform(passages, lambda x: F.xxhash64(x)))


def _cell(key: str, row: int, attempt: int) -> Column:
    """Cell of a hash in a row of ``slots`` cells (a power of two); every attempt deals hashes anew."""
    slot = F.xxhash64(F.col(key), F.lit(3 * attempt + row)).bitwiseAND(F.col("slots") - 1)
    return F.lit(row << 40) + slot


def _summed(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys, "cell").agg(F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))


def sketch(hashes: DataFrame, *keys: str, attempt: int = 0) -> DataFrame:
    """Cells ``n, key, check`` of the hashes ``key``, each counted ``n`` times (-1 subtracts), for each value of ``keys``."""
    cells = F.array(*[_cell("key", row, attempt) for row in range(3)])
    return _summed(hashes.select(*keys, "n", "key", F.xxhash64("key").alias("check"), F.explode(cells).alias("cell")), *keys)


def _peeled(cells: DataFrame, attempt: int) -> DataFrame:
    """``pair, differing, left``: hashes recovered from subtracted sketches, and cells that stay filled."""
    found = F.struct(F.lit(_FOUND).cast("long").alias("cell"), F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    for step in range(STEPS):
        row = step % 3
        single = (F.shiftright("cell", 40) == row) & (F.abs("n") == 1) & (F.col("check") == F.xxhash64("key"))
        taken = [F.struct(_cell("key", other, attempt).alias("cell"), (-F.col("n")).alias("n"), "key", "check") for other in range(3) if other != row]
        after = F.when(single, F.array(found, *taken)).otherwise(F.array(F.struct("cell", "n", "key", "check")))
        cells = _summed(cells.select("pair", "slots", F.inline(after)), "pair", "slots").where("n <> 0 OR key <> 0")
    of_found = F.col("cell") == _FOUND
    return cells.groupBy("pair").agg(F.coalesce(F.sum(F.when(of_found, F.col("n"))), F.lit(0)).alias("differing"), F.count_if(~of_found).alias("left"))


def differences(pairs: DataFrame) -> DataFrame:
    """``pair, differing``: how many hashes only one of the arrays ``x`` and ``y`` has; pairs without any are left out.

    ``pair`` is a unique number. The first attempt uses sketches of the size of fingerprints. Pairs that it cannot
    peel get sketches with room for all their hashes, then twice as much each time, until none is left.
    """
    done, todo, attempt = None, pairs.withColumn("slots", F.lit(SLOTS).cast("long")), 0
    while True:
        versions = F.array(F.struct(F.lit(1).cast("long").alias("n"), F.col("x").alias("keys")), F.struct(F.lit(-1).cast("long").alias("n"), F.col("y").alias("keys")))
        hashes = todo.repartition("pair").select("pair", "slots", F.inline(versions)).select("pair", "slots", "n", F.explode("keys").alias("key"))
        tried = written(_peeled(sketch(hashes, "pair", "slots", attempt=attempt).where("n <> 0 OR key <> 0"), attempt), "differences")
        found = tried.where("left = 0").select("pair", "differing")
        done = found if done is None else done.unionByName(found)
        failed = tried.where("left > 0").select("pair")
        if failed.isEmpty():
            return done
        attempt += 1
        room = F.greatest(F.lit(2 * SLOTS), F.size("x") + F.size("y"))
        larger = F.pow(F.lit(2), F.ceil(F.log2(room)) + attempt - 1).cast("long")
        todo = pairs.join(failed, "pair", "left_semi").withColumn("slots", larger)


def fingerprints(rows: DataFrame, *arrays: str) -> DataFrame:
    """``row`` and, for each array of hashes, the filled cells of its sketch as text; rows without any passage are left out.

    The result stays partitioned by ``row``, so the texts need no shuffle to be joined to other columns.
    """
    versions = F.array(*[F.struct(F.lit(k).alias("place"), F.col(name).alias("keys")) for k, name in enumerate(arrays)])
    hashes = rows.select("row", *arrays).repartition("row").select("row", F.inline(versions)).select(
        "row", "place", F.lit(SLOTS).cast("long").alias("slots"), F.lit(1).cast("long").alias("n"), F.explode("keys").alias("key"))
    number = F.shiftright("cell", 40) * SLOTS + F.col("cell").bitwiseAND(SLOTS - 1)
    cells = sketch(hashes, "row", "place", "slots").select("row", "place", F.struct(
        number.alias("number"), F.concat_ws(".", F.hex(number), F.hex("n"), F.hex("key"), F.hex("check")).alias("text")).alias("cell"))
    return cells.groupBy("row").agg(*[
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("place") == k, F.col("cell"))))["text"], " ").alias(name) for k, name in enumerate(arrays)])


def compare_fingerprints(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``n_differing``: how many passages only one of the texts of ``fingerprint`` and ``other_fingerprint`` has.

    It needs no texts, so stored fingerprints can be compared at any time. Null means that the texts differ by more than
    fingerprints can tell, or that one of the two is missing. All other columns are kept.
    """
    rows = written(pairs.select(F.struct(*pairs.columns).alias("kept"), F.monotonically_increasing_id().alias("pair")), "fingerprint-pairs")
    both = F.array(*[F.struct(F.lit(sign).alias("sign"), F.split(f"kept.{name}", " ").alias("texts")) for sign, name in ((1, "fingerprint"), (-1, "other_fingerprint"))])
    cells = rows.select("pair", F.inline(both)).select("pair", "sign", F.explode(F.slice("texts", 2, 3 * SLOTS)).alias("text"))
    number, n, key, check = [F.conv(F.split_part("text", F.lit("."), F.lit(k)), 16, -10).cast("long") for k in range(1, 5)]
    cells = cells.select("pair", F.lit(SLOTS).cast("long").alias("slots"), (F.col("sign") * n).alias("n"), key.alias("key"), check.alias("check"),
                         (F.floor(number / SLOTS) * (1 << 40) + number % SLOTS).alias("cell"))
    peeled = _peeled(_summed(cells.repartition("pair"), "pair", "slots").where("n <> 0 OR key <> 0"), 0)
    known = F.col("kept.fingerprint").isNotNull() & F.col("kept.other_fingerprint").isNotNull() & (F.coalesce("left", F.lit(0)) == 0)
    return rows.join(peeled, "pair", "left").select("kept.*", F.when(known, F.coalesce("differing", F.lit(0))).alias("n_differing"))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each text and that of the next larger ``doc_id``; the last is followed by the first.

    Null texts count as empty, rows without ``doc_id`` come first, and rows with equal ``doc_id`` are ordered by their texts.
    Documents are ordered within groups of neighbours, so no task holds them all.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = min(MOST_GROUPS, 1 + docs.count() // GROUP_DOCUMENTS)
    bounds = docs.approxQuantile("doc_id", [k / groups for k in range(1, groups)], 0.2 / groups) if groups > 1 else []
    group = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    docs = docs.withColumn("_group", group)
    heads = docs.groupBy("_group").agg(F.min(F.struct("doc_id", "text"))["text"].alias("_head"))
    order = Window.orderBy("_group")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("_group", F.coalesce(F.lead("_head").over(order), F.first("_head").over(whole)).alias("_head"))
    found = docs.withColumn("next_text", F.lead("text").over(Window.partitionBy("_group").orderBy("doc_id", "text")))
    return found.join(heads, "_group").select("doc_id", "text", F.coalesce("next_text", "_head").alias("next_text"))


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and the likeness of ``text`` to ``edited`` and to ``next_text``.

    ``near_edited`` and ``near_next`` are the shares of all passages of two texts that both have; 1 if neither has any.
    A fingerprint starts with a hash of the whole text, so texts have equal ones only if they are equal.
    The other columns are kept, but for the three texts.
    """
    names = ("text", "edited", "next_text")
    kept = [c for c in texts.columns if c not in names]
    rows = texts.select(
        F.struct(*kept).alias("kept"), F.monotonically_increasing_id().alias("row"),
        *[F.hex(F.xxhash64(name)).alias(f"{name}_hash") for name in names[:2]],
        *[passage_hashes(F.col(name)).alias(name) for name in names])
    rows = written(rows.select("*", *[F.size(name).alias(f"{name}_size") for name in names]), "versions")

    pairs = F.array(*[F.struct((F.col("row") * 2 + k).alias("pair"), F.col("text").alias("x"), F.col(other).alias("y")) for k, other in enumerate(names[1:])])
    apart = differences(rows.select(F.inline(pairs))).groupBy(F.shiftright("pair", 1).alias("row")).agg(
        *[F.coalesce(F.sum(F.when(F.col("pair") % 2 == k, F.col("differing"))), F.lit(0)).alias(f"{other}_apart") for k, other in enumerate(names[1:])])

    def likeness(other: str) -> Column:
        total, differing = F.col("text_size") + F.col(f"{other}_size"), F.coalesce(f"{other}_apart", F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - differing) / (total + differing))

    return rows.drop(*names).join(apart, "row", "left").join(fingerprints(rows, "text", "edited"), "row", "left").select(
        "kept.*", F.concat_ws(" ", "text_hash", "text").alias("fingerprint"), F.concat_ws(" ", "edited_hash", "edited").alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"), likeness("next_text").alias("near_next"))


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document with an edited version and with the next document.

    The edited version has the last quarter of its characters replaced by the beginning of the next document.
    """
    docs = with_next(read_table(spark, data_dir, "documents")).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.col("n_chars").cast("int") - cut), F.col("next_text").substr(F.lit(1), cut))
    return compare_versions(docs.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256)))
