"""Jaccard similarity join over the word n-gram (shingle) sets of documents.

1. Documents with identical sets are *exact duplicates*. The one with the smallest id represents them.
2. MinHash LSH banding assigns the sets to buckets. Only sets that share a bucket are *candidates*.
3. A shingle unique to one candidate contributes to no intersection. Candidates with too many unique shingles
   cannot match and are pruned, which shrinks the buckets of widely quoted passages. Candidates of equal size that
   differ only in unique shingles, such as pages from one template, form an *equivalence group*. They have the same
   similarity to every other set, so only one *representative* per group is compared.
4. Representatives are partitioned into *blocks* of bounded size, co-locating sets from the same bucket where they
   fit. A *tile* is a pair of blocks that share a bucket, and needs only the members that share one with the other.
5. A task verifies all pairs in a tile exactly with one matrix product. Output is per member rather than per pair:
   its link count and one member it is connected to. The connected components are the duplicate clusters.

Each pair belongs to one tile regardless of how many bands it shares, so no link is counted twice. Skewed buckets
are spread across many tiles, and their pairs are never materialised as rows. Bucket size is not capped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from odograph.llm.columns import hash128
from odograph.llm.selection import with_ids
from odograph.llm.shingles import TILE, Banding, shingle_sets, signatures, verify_tiles
from odograph.llm.tasks import apply_in_chunks, valid
from odograph.operators.graphs import connected_components
from odograph.operators.ordering import get_shuffle_partitions
from odograph.workspace import stored

# Approximate upper bounds per block. The shingle limit gives long documents smaller blocks.
BLOCK_DOCUMENTS = 1_024
BLOCK_SHINGLES = 500_000
# Buckets are split eight times finer, up to this many blocks, so that even mid-sized ones run across many tasks.
_FINE_BLOCKS = 16


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999999,
    max_hashes: int = 192,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per integer ``doc_id`` with ``class_id``, the smallest id in its connected component;
    ``n_links``, the number of other documents it is linked to, including exact duplicates; and ``copy_of``, the
    smallest id with the same set. Every link is verified against the full sets. A pair exactly at the threshold
    is found with probability ``recall``, and more similar pairs with higher probability.

    Text is split on ASCII whitespace and lowercased. A text with too few words yields a single shingle of all
    its words, so null and blank texts are duplicates of each other. Rows with a null id are dropped. Rows that
    share an id count as one document; if their texts differ, the one with the greatest set digest is used.
    Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"), valid(col("text")).alias("text")
    ).dropna(subset="doc_id")
    texts = texts.withColumn("version", xxhash64("text"))
    doc_signatures = stored(
        _compute_signatures(
            texts, words, Banding.for_recall(threshold, recall, max_hashes)
        )
    )
    first_doc = F.min(struct("doc_id", "version", "size", "buckets")).alias("first")
    sets = doc_signatures.groupBy("digest").agg(first_doc, count("*").alias("copies"))
    sets = stored(sets.select("digest", "first.*", "copies"))
    entries = stored(_find_shared_buckets(sets))
    candidates = stored(
        _find_candidates(
            texts, sets.drop("digest", "buckets"), entries, words, threshold
        )
    )

    first_in_group = F.min("doc_id").alias("doc_id"), min_by("home", "doc_id").alias(
        "home"
    )
    representatives = stored(
        candidates.groupBy("shape", "size").agg(
            *first_in_group, F.sum("copies").alias("weight")
        )
    )
    edges = stored(
        _tile_places(representatives, entries, block_documents)
        .join(candidates.select("doc_id", "size", "shared").hint("merge"), "doc_id")
        .repartition(get_shuffle_partitions(spark), *TILE)
        .sortWithinPartitions(*TILE, "block", "doc_id")
        .mapInArrow(
            partial(verify_tiles, threshold=threshold), "a long, b long, links long"
        )
    )
    set_results = sets.join(
        _propagate_to_duplicates(candidates, representatives, edges, threshold),
        "doc_id",
        "left",
    ).selectExpr(
        "digest",
        "nvl(class_id, doc_id) AS class_id",
        "copies - 1 + nvl(links, 0) AS n_links",
        "doc_id AS copy_of",
    )
    return doc_signatures.join(stored(set_results), "digest").select(
        "doc_id", "class_id", "n_links", "copy_of"
    )


def _compute_signatures(texts: DataFrame, words: int, banding: Banding) -> DataFrame:
    minhash = partial(signatures, words=words, banding=banding)
    signature = apply_in_chunks(
        texts.sparkSession,
        minhash,
        col("text"),
        "digest binary, size long, buckets array<long>",
    )
    rows = texts.select(
        "doc_id", struct(signature.alias("signature"), "version").alias("row")
    )
    return (
        rows.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.version", "row.signature.*")
    )


def _find_shared_buckets(sets: DataFrame) -> DataFrame:
    """Return the entries of buckets with multiple sets, with the bucket's size (``crowd``) and min id (``first``)."""
    entries = sets.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("crowd"), F.min("doc_id").alias("first")
    )
    # Here and below, the hinted side grows with the corpus and must not be broadcast. A hash join avoids a sort.
    return entries.join(
        stored(bucket_stats.where("crowd > 1")).hint("shuffle_hash"), "bucket"
    )


def _find_candidates(
    texts: DataFrame, sets: DataFrame, entries: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Return the sets that can match, with their ``shared`` shingles, equivalence group key (``shape``) and ``home``.

    ``home`` is the blocking key: the smallest id in the set's largest bucket. Near-duplicates usually share it
    and are therefore assigned to the same block.
    """
    block_keys = entries.groupBy("doc_id").agg(
        min_by("first", struct(-col("crowd"), "first")).alias("home")
    )
    bucketed = stored(block_keys.join(sets, "doc_id"))
    candidate_texts = with_ids(texts, bucketed).join(
        bucketed.hint("shuffle_hash"), ["doc_id", "version"]
    )
    shingles = apply_in_chunks(
        texts.sparkSession,
        partial(shingle_sets, words=words),
        col("text"),
        "array<long>",
    )
    shingled = stored(
        candidate_texts.dropDuplicates(["doc_id", "version"])
        .withColumn("shingles", shingles)
        .drop("text")
    )

    by_shingle = shingled.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    singletons = by_shingle.agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    ).where("holders = 1")
    singletons_by_doc = singletons.groupBy("doc_id").agg(
        collect_list("shingle").alias("private")
    )
    return (
        shingled.join(singletons_by_doc.hint("merge"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "copies",
            "size",
            "home",
            "array_except(shingles, nvl(private, array())) AS shared",
        )
        .where(size("shared") / col("size") >= threshold)
        .withColumn("shape", hash128("size", "shared"))
    )


def _tile_places(
    sets: DataFrame, entries: DataFrame, block_documents: int
) -> DataFrame:
    """Assign each set to a ``block`` and return one row for every tile ``(low, high)`` that needs the set."""
    min_blocks = count("*") / block_documents
    n_blocks = greatest(
        min_blocks,
        least(8 * min_blocks, lit(_FINE_BLOCKS)),
        F.sum("size") / BLOCK_SHINGLES,
    )
    block_stats = sets.groupBy("home").agg(
        ceil(n_blocks).alias("blocks"), (count("*") / ceil(n_blocks)).alias("fill")
    )
    block = xxhash64("home", pmod(xxhash64("doc_id"), "blocks")).alias("block")
    members = stored(
        sets.join(stored(block_stats), "home").select("doc_id", "weight", block, "fill")
    )
    tile_keys = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    return _assign_block_pairs(entries, members).select(
        "doc_id", "weight", "block", *tile_keys
    )


def _assign_block_pairs(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each member with every ``partner`` block it shares a bucket with, including its own block.

    If at least a quarter of a block is in the shared bucket, the whole block is paired. Near-duplicates share
    most of their buckets, and would otherwise produce each pairing once per band.
    """
    entries = stored(entries.join(members, "doc_id").select("bucket", *members.columns))
    occupancy = stored(
        entries.groupBy("bucket", "block").agg(
            (4 * count("*") >= F.max("fill")).alias("mostly")
        )
    )
    block_pairs = occupancy.join(
        occupancy.select("bucket", col("block").alias("partner")), "bucket"
    )
    dense_pairs = stored(
        block_pairs.where("mostly").select("block", "partner").distinct()
    )
    sparse_pairs = block_pairs.where("NOT mostly").join(
        dense_pairs, ["block", "partner"], "left_anti"
    )
    sparse_pairs = (
        sparse_pairs.join(entries, ["bucket", "block"])
        .select(*members.columns, "partner")
        .distinct()
    )
    return members.join(dense_pairs, "block").unionByName(sparse_pairs)


def _propagate_to_duplicates(
    candidates: DataFrame,
    representatives: DataFrame,
    edges: DataFrame,
    threshold: float,
) -> DataFrame:
    """Propagate each representative's results to its equivalence group and add the links within the group."""
    link_counts = edges.groupBy(col("a").alias("doc_id")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(edges, []).withColumnRenamed("node", "doc_id")
    results = representatives.join(link_counts, "doc_id", "left").join(
        components, "doc_id", "left"
    )
    per_group = stored(
        results.selectExpr(
            "shape",
            "weight",
            "nvl(links, 0) AS links",
            "nvl(component, doc_id) AS first",
        )
    )
    matches_within_group = (
        size("shared") / (2 * col("size") - size("shared")) >= threshold
    )
    joined = (
        candidates.withColumn("mutual", matches_within_group)
        .drop("shared")
        .join(per_group, "shape")
    )
    link_totals = joined.selectExpr(
        "doc_id", "first AS class_id", "links + if(mutual, weight - copies, 0) AS links"
    )
    return link_totals.where("links > 0")
