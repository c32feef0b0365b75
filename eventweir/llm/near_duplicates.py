"""Group near-duplicate documents into connected components.

Two documents are candidates if they collide in a hash table of the tensored MinHash. Every match
between candidates is accounted for without enumerating all pairs in a bucket:

1. Deduplicate documents with identical words, keeping one representative.
2. Compare each document with one hub, the most typical member of its buckets. This connects most
   of a duplicate group of any size with one comparison per member.
3. Apply an exact prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", 2008) to documents that still share a bucket with another group. This prunes those
   that only share a common passage. Compare the rest with their best candidates.
4. Compare all pairs that pass the filter and are still in different groups. If there are many, use
   progressively larger passes, since each match makes more comparisons redundant.

Hot keys are pre-aggregated and joined back in a form that AQE's skew join handling can split.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import prepare_skew_join, alias_columns
from eventweir.functions.hashing import uniform_hash
from eventweir.llm.components import compress_paths, map_to_parent, merge_components
from eventweir.llm.minhash import TensoredMinHash
from eventweir.llm.workers import map_values, text_bytes
from eventweir.sources.scratch import Materializer, scratch_tables, written

DEFAULT_SCHEME = TensoredMinHash()

# Approximate number of documents per block when a part's posting list is salted for the self-join.
BLOCK_MEMBERS = 64
FIRST_EFFORT = 128

_POSTING_COLUMNS = ("doc_id", "group", "n_shingles", "reach")


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64("text").alias("text_hash")


def _compute_sketches(docs: DataFrame, scheme: TensoredMinHash) -> DataFrame:
    """Compute one MinHash sketch per id, choosing the text with the smallest hash."""
    sketches = map_values(
        docs.filter(F.col("doc_id").isNotNull()),
        text_bytes(),
        scheme.sketch,
        "n_shingles long, digest binary, halves array<long>",
        keep=("doc_id", _text_hash()),
    )
    first_sketch = F.min(F.struct("text_hash", "n_shingles", "digest", "halves")).alias(
        "sketch"
    )
    return sketches.groupBy("doc_id").agg(first_sketch).select("doc_id", "sketch.*")


def _drop_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty documents with identical words, keeping the smallest id."""
    representative = F.min(
        F.struct("doc_id", "text_hash", "n_shingles", "halves")
    ).alias("original")
    non_empty = sketches.filter("n_shingles > 0")
    return (
        non_empty.groupBy("digest").agg(representative).select("digest", "original.*")
    )


def _filter_colliding_keys(members: DataFrame) -> DataFrame:
    """Keep the half keys shared by multiple groups, and the members with at least two of them.

    Other half keys cannot produce a cross-group collision, so most documents generate no bucket
    keys. `typicality` increases with the frequency of a member's half keys and rarely has ties.
    """
    member_columns = ("doc_id", "text_hash", "n_shingles", "group")
    half_keys = members.select(*member_columns, F.explode("halves").alias("half"))
    key_stats = half_keys.groupBy("half").agg(
        *alias_columns(holders=F.count("*"), contested=F.min("group") != F.max("group"))
    )
    hub_score = F.sum("holders") + uniform_hash(0, "hub", "doc_id")
    return (
        half_keys.join(prepare_skew_join(key_stats.filter("contested")), "half")
        .groupBy(*member_columns)
        .agg(
            *alias_columns(
                halves=F.sort_array(F.collect_list("half")), typicality=hub_score
            )
        )
        .filter(F.size("halves") > 1)
    )


def _assign_lsh_buckets(members: DataFrame, *columns: str) -> DataFrame:
    """Return one row per pair of a member's half keys, hashed into an LSH `bucket`."""
    first_keys = members.select(
        *columns, "halves", F.posexplode("halves").alias("place", "first")
    )
    remaining_keys = F.slice("halves", F.col("place") + 2, F.size("halves"))
    key_pairs = first_keys.select(
        *columns, "first", F.explode(remaining_keys).alias("second")
    )
    return key_pairs.select(*columns, F.xxhash64("first", "second").alias("bucket"))


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each member with its most frequent hub. Hubs have higher `typicality`, so no cycles form."""
    bucket_members = _assign_lsh_buckets(members, "doc_id", "typicality")
    hubs = bucket_members.groupBy("bucket").agg(
        *alias_columns(
            other=F.max_by("doc_id", "typicality"),
            most=F.max("typicality"),
            size=F.count("*"),
        )
    )
    collisions = bucket_members.join(
        prepare_skew_join(hubs.filter("size > 1")), "bucket"
    )
    collision_counts = (
        collisions.filter("typicality < most").groupBy("doc_id", "other").count()
    )
    return collision_counts.groupBy("doc_id").agg(
        F.max_by("other", "count").alias("other")
    )


def _build_prefix_postings(
    members: DataFrame, texts: DataFrame, scheme: TensoredMinHash
) -> DataFrame:
    """Index each member's prefix: the parts that can be the first overlap in a cross-group match.

    A `part` is the set of shingles that occur in exactly the same documents, such as a passage.
    Parts are ordered by ascending document frequency, and `reach` counts a member's shingles from
    that part onwards. The reach of the first part two members share is an upper bound on their
    overlap. Parts confined to one group are skipped, as they add no cross-group overlap.
    """
    shingle_sets = map_values(
        texts.join(members.select("doc_id", "group", "n_shingles"), "doc_id"),
        F.col("text"),
        lambda text: (scheme.shingle_hashes(text),),
        "shingles array<long>",
        keep=("doc_id", "group", "n_shingles"),
    )
    shingles = shingle_sets.withColumn("shingle", F.explode("shingles"))
    shingle_stats = shingles.groupBy("shingle").agg(
        *alias_columns(
            holders=F.count("*"),
            part=F.bit_xor(F.xxhash64("doc_id")),
            contested=F.min("group") != F.max("group"),
        )
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "part")
    return (
        shingles.join(prepare_skew_join(shingle_stats.filter("contested")), "shingle")
        .groupBy("doc_id", "group", "n_shingles", "holders", "part")
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
        .filter(100 * F.col("reach") >= scheme.min_percent * F.col("n_shingles"))
        .select("part", *_POSTING_COLUMNS)
    )


def _meets_jaccard_threshold(
    overlap: Column, other_size_col: str, scheme: TensoredMinHash
) -> Column:
    union_size = F.col("n_shingles") + F.col(other_size_col) - overlap
    return 100 * overlap >= scheme.min_percent * union_size


def _filter_candidate_pairs(
    paired_postings: DataFrame, scheme: TensoredMinHash
) -> DataFrame:
    """Return the distinct cross-group (document, `partner`) pairs that could meet the threshold."""
    return (
        paired_postings.filter(F.col("group") != F.col("partner.group"))
        .filter(
            _meets_jaccard_threshold(
                F.least("reach", "partner.reach"), "partner.n_shingles", scheme
            )
        )
        .selectExpr("doc_id", "partner.doc_id as other")
        .distinct()
    )


def _with_best_partner(postings: DataFrame, scheme: TensoredMinHash) -> DataFrame:
    """Add `partner`: the posting for the same part with the highest ratio of reach to set size.

    Drop postings whose reach cannot meet the threshold even against the part's smallest document.
    """
    coverage = (F.col("reach") / F.col("n_shingles")).alias("cover")
    hubs = postings.groupBy("part").agg(
        *alias_columns(
            partner=F.max(F.struct(coverage, *_POSTING_COLUMNS)),
            smallest=F.min("n_shingles"),
        )
    )
    can_match = _meets_jaccard_threshold(F.col("reach"), "smallest", scheme)
    return postings.join(prepare_skew_join(hubs), "part").filter(can_match)


def _get_unresolved_parts(postings: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the postings of parts that still span multiple groups, with `outsiders` and `blocks`.

    `outsiders` counts the documents outside the part's largest group. Every cross-group pair
    includes at least one of them.
    """
    postings = map_to_parent(
        postings.select("part", *_POSTING_COLUMNS), "group", forest
    )
    group_sizes = postings.groupBy("part", "group").count()
    part_stats = group_sizes.groupBy("part").agg(
        *alias_columns(
            largest_group=F.max(F.struct("count", "group"))["group"],
            outsiders=F.sum("count") - F.max("count"),
            blocks=F.ceil(F.sum("count") / BLOCK_MEMBERS),
        )
    )
    return postings.join(prepare_skew_join(part_stats.filter("outsiders > 0")), "part")


def _generate_cross_group_pairs(
    postings: DataFrame, pair_budget: int, scheme: TensoredMinHash
) -> DataFrame:
    """Generate about `pair_budget` pairs per posting; exhaustive if `outsiders` is within budget."""
    n_blocks = F.col("blocks")
    n_probed_blocks = F.least(
        n_blocks, F.ceil(n_blocks * pair_budget / F.col("outsiders"))
    )
    replicated_partners = postings.filter(
        F.col("group") != F.col("largest_group")
    ).select(
        "part",
        F.explode(F.sequence(F.lit(0), n_probed_blocks - 1)).alias("block"),
        F.struct(*_POSTING_COLUMNS).alias("partner"),
    )
    salted_postings = postings.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), n_blocks)
    )
    return _filter_candidate_pairs(
        salted_postings.join(replicated_partners, ["part", "block"]), scheme
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, scheme: TensoredMinHash
) -> DataFrame:
    """Return the `(doc_id, other)` pairs whose full shingle sets meet the similarity threshold.

    `other` may be a hot key. It is joined last, when the pairs already include one text, so that
    skewed partitions are split based on that text's size.
    """
    other_texts = texts.selectExpr("doc_id as other", "text as other_text")
    comparisons = map_values(
        pairs.join(texts, "doc_id").join(other_texts, "other"),
        F.array("text", "other_text"),
        lambda text_pair: (scheme.alike(*text_pair),),
        "alike boolean",
        keep=("doc_id", "other"),
    )
    return comparisons.filter("alike").drop("alike")


def _build_component_forest(
    docs: DataFrame,
    unique_sketches: DataFrame,
    scheme: TensoredMinHash,
    materialize: Materializer,
) -> DataFrame:
    """Build a path-compressed `(doc_id, parent)` forest with one tree per non-singleton group."""
    members = materialize(
        _filter_colliding_keys(unique_sketches.withColumn("group", F.col("doc_id")))
    )
    # Members scale with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    texts = materialize(
        docs.select("doc_id", _text_hash(), text_bytes().alias("text"))
        .join(members.hint("shuffle_hash"), ["doc_id", "text_hash"], "left_semi")
        .dropDuplicates(["doc_id", "text_hash"])
        .drop("text_hash")
    )
    hub_edges = _confirmed(materialize(_pair_with_hubs(members)), texts, scheme)
    forest = compress_paths(hub_edges.withColumnRenamed("other", "parent"), materialize)

    unresolved = materialize(
        _filter_colliding_keys(map_to_parent(members, "group", forest))
    )
    postings = materialize(
        _with_best_partner(
            materialize(_build_prefix_postings(unresolved, texts, scheme)), scheme
        )
    )
    texts = materialize(
        texts.join(postings.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    forest = merge_components(
        forest,
        _confirmed(_filter_candidate_pairs(postings, scheme), texts, scheme),
        materialize,
    )

    pair_budget = FIRST_EFFORT
    while True:
        postings = materialize(_get_unresolved_parts(postings, forest))
        pairs = _generate_cross_group_pairs(postings, pair_budget, scheme)
        forest = merge_components(forest, _confirmed(pairs, texts, scheme), materialize)
        if postings.filter(f"blocks > 1 and outsiders > {pair_budget}").isEmpty():
            return forest
        pair_budget *= 8


def _find_connected_components(docs: DataFrame, scheme: TensoredMinHash) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles` and `component_id` for every non-null id."""
    with scratch_tables(docs.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(docs, scheme))
        unique_sketches = materialize(_drop_exact_duplicates(sketches))
        forest = _build_component_forest(docs, unique_sketches, scheme, materialize)
        min_ids = forest.groupBy(F.col("parent").alias("doc_id")).agg(
            F.min(F.least("doc_id", "parent")).alias("parent")
        )
        labels = unique_sketches.selectExpr("digest", "doc_id as label")
        labels = map_to_parent(
            map_to_parent(labels, "label", forest), "label", prepare_skew_join(min_ids)
        )
        labelled = sketches.join(labels, "digest", "left")
        component_id = F.coalesce("label", "doc_id").alias("component_id")
        return written(
            labelled.select("doc_id", "text_hash", "n_shingles", component_id)
        )


def near_duplicate_groups(
    docs: DataFrame, scheme: TensoredMinHash = DEFAULT_SCHEME
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every document.

    `component_id` is the smallest id in the connected component, and that document is kept. Every
    match is verified on the full texts. With the default scheme, a pair exactly at the threshold
    is missed as a candidate with a probability below 1 in 100,000.

    Texts that are null or have no words never match. Rows that share an id count as one document,
    with one text chosen deterministically. Rows with a null id are kept, with a null component.
    """
    null_id_docs = map_values(
        docs.filter(F.col("doc_id").isNull()),
        text_bytes(),
        lambda text: scheme.sketch(text)[:1],
        "n_shingles long",
    )
    groups = (
        _find_connected_components(docs, scheme)
        .drop("text_hash")
        .unionByName(null_id_docs, True)
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHash = DEFAULT_SCHEME
) -> DataFrame:
    """Return one unchanged row for each document that `near_duplicate_groups` keeps."""
    join_keys = ["doc_id", "text_hash"]
    representatives = _find_connected_components(docs, scheme).filter(
        "doc_id = component_id"
    )
    keyed_docs = docs.select("doc_id", _text_hash(), F.struct("*").alias("row"))
    # Spark deduplicates within each task before the shuffle, and the join reuses that shuffle.
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    unique_docs = keyed_docs.withColumn(
        "copy", F.row_number().over(dedup_window)
    ).filter("copy = 1")
    deduplicated = unique_docs.join(representatives, join_keys, "left_semi")
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))
