"""Near-duplicate documents by one-permutation MinHash and star-shaped links.

Documents are compared as sets of five-word shingles. Equal sets are classed
together first, so copies cost one representative. Each representative's
shingle hashes are dealt into bins by one permutation; the smallest of each bin
is a signature slot, and empty bins borrow from others by optimal
densification. Slots are joined into bands, and documents that share a band
value meet in a bucket. A bucket first links its members to a few centres,
which joins most groups at the price of a few pairs per member. Members that
are still apart after that meet by their rarest shingles, of which any similar
pair shares one: letters of one form, almost alike enough, are told apart
without comparing all of them, and no two similar documents of a bucket stay
apart. Only full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.hashing import mix, shingle_sets
from fareline.llm.scratch import saved

BANDS, ROWS = 32, 6
SLOTS = BANDS * ROWS
#: Similarity in percent from which documents count as near copies.
SIMILAR = 80
#: By attempt, the bin that each empty bin borrows from.
_DONORS = np.random.default_rng(11).integers(0, SLOTS, (16 * SLOTS, SLOTS))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of slots per set: the smallest hash dealt into each bin, or into its first filled donor.

    The sets are sorted; an empty one gets a row of zeros.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    bins = (((hashes >> np.uint64(32)) * np.uint64(SLOTS)) >> np.uint64(32)).astype(np.int64)
    places = np.repeat(np.arange(len(sets)) * SLOTS, sizes) + bins
    first = np.flatnonzero(np.diff(places, prepend=-1))
    slots, filled = np.zeros(len(sets) * SLOTS, dtype=np.uint64), np.zeros(len(sets) * SLOTS, dtype=bool)
    slots[places[first]] = hashes[first]
    filled[places[first]] = True
    empty, attempt = np.flatnonzero(~filled & np.repeat(sizes > 0, SLOTS)), 0
    while len(empty):
        bins = empty % SLOTS
        donors = empty - bins + _DONORS[attempt % len(_DONORS), bins]
        found = filled[donors]
        slots[empty[found]] = slots[donors[found]]
        empty, attempt = empty[~found], attempt + 1
    return slots.reshape(-1, SLOTS)


def band_values(slots: np.ndarray) -> np.ndarray:
    """One value per band of each row of slots, different for different bands."""
    total = np.tile(np.arange(BANDS, dtype=np.uint64), (len(slots), 1))
    for i in range(ROWS):
        total = mix(total + slots[:, i::ROWS])
    return total


def _binaries(column: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in column)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for sets in shingle_sets(_binaries(batch.column("text"))):
            ends = np.cumsum([0, *map(len, sets)])
            sums = [np.append(np.uint64(0), np.cumsum(mix(np.concatenate(sets) ^ np.uint64(salt)))) for salt in (0, 0x5555)]
            bands = pa.array(band_values(signatures(sets)).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(sets)), pa.array(np.diff(ends)),
                 *(pa.array(np.diff(total[ends]).view(np.int64)) for total in sums),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, bands)],
                ["doc_id", "n_shingles", "key_one", "key_two", "bands"],
            )
            at += len(sets)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for sets in shingle_sets(_binaries(batch.column("text"))):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(sets)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "shingles"],
            )
            at += len(sets)


def _centres(crowded: DataFrame) -> DataFrame:
    """Three centres of each bucket: the best connected member, the first, and a random one."""
    chosen = [
        F.max_by("id", F.struct("weight", -F.col("id"))),
        F.min("id"),
        F.min_by("id", F.xxhash64("id")),
    ]
    return crowded.groupBy("bucket").agg(F.array_distinct(F.array(*chosen)).alias("centres"))


def _apart(others: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their component.

    ``others`` are the members that were no centres.
    """
    labelled = others.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return labelled.join(split, "bucket", "left_semi").select("id", "component").distinct()


def candidates(members: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (id, component) in which all similar ones of different components are.

    Every set's shingles are put in one order: those within one component
    first, then from rare to common. Of a similar pair the larger set (n
    shingles, a share t of them similar) has a common shingle among its first
    n - ceil(t n) + 1, and the smaller one has it among its first
    n - ceil(2 t n / (1 + t)) + 1. From the first one on, both must have enough
    shingles left. Shingles within one component join nothing new, so they only
    take up places.
    """
    held = members.join(sets.withColumnRenamed("doc_id", "id"), "id").select(
        "id", "component", F.xxhash64("shingles").alias("own"), F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle")
    )
    shared = (
        held.groupBy("shingle")
        .agg(F.count("*").alias("often"), F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least < most").drop("most")
    )
    common = F.sort_array(F.collect_list(F.struct("often", "shingle", F.expr("component = least").alias("main"))))
    first = (
        held.join(shared, "shingle")
        .groupBy("id", "own", "component", "n").agg(common.alias("common"))
        .withColumn("larger", F.expr(f"size(common) + 1 - ceil({similar} * n / 100.0D - 1e-6)"))
        .withColumn("smaller", F.expr(f"size(common) + 1 - ceil({2 * similar} * n / {100 + similar}.0D - 1e-6)"))
        .where("larger > 0")
        .select("id", "own", "component", "n", "smaller", F.size("common").alias("left"), F.posexplode(F.expr("slice(common, 1, int(larger))")).alias("place", "token"))
        .select("*", "token.shingle", "token.main").withColumn("left", F.expr("left - place"))
    )
    # Members of a shingle's main component, often very many, meet only the others.
    one = first.where("place < smaller").withColumn("main", F.explode(F.expr("if(main, array(false), array(false, true))")))
    return (
        one.alias("one").join(first.alias("other"), ["shingle", "main"])
        .where("one.component != other.component and struct(one.n, one.id, one.own) < struct(other.n, other.id, other.own)")
        .where(f"{100 + similar} * least(one.left, other.left) >= {similar} * (one.n + other.n)")
        .select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
        .where(100 * shared >= similar * (F.size("left") + F.size("right") - shared))
        .select("a", "b")
    )


def near_duplicates(documents: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Each document's shingle count and near-copy component.

    ``documents`` needs doc_id and text; other columns are ignored. Two
    documents are linked when their sets share ``similar`` percent of their
    union or more. Returns doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (the document stands for its
    component). A null, empty or blank text has no shingles and is linked with
    nothing. A row without doc_id takes no part: it has no component and is
    kept. Repeated rows get equal results; an id with several texts is linked
    as each of them is.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = saved(
        texts.mapInArrow(
            _sketches, "doc_id long, n_shingles long, key_one long, key_two long, bands array<long>"
        ),
        "sketches",
    )
    key = ["key_one", "key_two", "n_shingles"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = saved(usable.groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")
    banded = classes.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    crowded = saved(banded.join(shared, "bucket"), "buckets")
    weights = crowded.groupBy("id").agg(F.sum("size").alias("weight"))
    crowded = saved(crowded.join(weights, "id").select("bucket", "id", "weight"), "buckets")
    sets = saved(
        texts.join(weights.select(F.col("id").alias("doc_id")), "doc_id").mapInArrow(
            _sets, "doc_id long, shingles array<long>"
        ),
        "sets",
    )
    members = saved(crowded.join(_centres(crowded), "bucket"), "buckets")
    pairs = members.select("id", F.explode("centres").alias("centre")).where("id != centre")
    pairs = pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    links = saved(_confirmed(pairs, sets, similar), "found")
    others = members.where(~F.array_contains("centres", F.col("id"))).select("bucket", "id")
    apart = saved(_apart(others, connected_components(links)), "apart")
    found = saved(_confirmed(candidates(apart, sets, similar), sets, similar), "found")
    components = connected_components(links.union(found))
    owners = classes.join(components, "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.join(owners, key, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all documents, linked at 85 percent of shared shingles."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), similar=85)
