"""The corpus operators applied to the tables of a folder: ``query(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrisk.llm import (
    balanced_mix,
    decision_list,
    html_text,
    interleaved_shards,
    language_profiles,
    pu_quality,
    quartile_digest,
    sentencepiece_codec,
    simhash,
    threshold_clusters,
    toxic_lexicon,
)
from skyrisk.llm.common import documents, held_out, stored
from skyrisk.llm.text_stats import RATIOS, share, text_counts
from skyrisk.sources.tables import read_table

#: What the quality rules may test: ratios that do not drift with a text's length.
RULE_STATISTICS = ["symbol_share", "upper_share", "repeat_share", "dup_lines"]
#: What the quality classifier weighs.
SCORE_STATISTICS = ["symbol_share", "upper_share", "repeat_share", "letter_share", "chars_per_word", "word_evidence"]


def tokenized(docs: DataFrame) -> DataFrame:
    """Token ids of each document, with their count and digests of the ids and the decoded text.

    ``ids`` are packed as little-endian unsigned 32-bit integers.
    """
    coded = sentencepiece_codec.encode_texts(docs.select("doc_id", "text"), sentencepiece_codec.model_bytes())
    return coded.select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded with the SentencePiece model in TOKENIZER_DIR, as counts and digests."""
    return tokenized(documents(spark, root, "doc_id", "text")).drop("ids")


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    pages = html_text.extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(documents(spark, root, "doc_id", "text"), shingle=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def with_ratios(counted: DataFrame) -> DataFrame:
    return counted.withColumns({name: share(*parts) for name, parts in RATIOS.items()})


def counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text statistics of every document, stored for several readers."""
    return stored(docs.select("doc_id", text_counts("text").alias("_counts")).select("doc_id", "_counts.*"), "text-counts")


#: Texts too short to judge, or made mostly of repeated word windows, fail before any learned rule.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether base and learned rules keep it."""
    counted = with_ratios(counts(documents(spark, root, "doc_id", "text")))
    rules = decision_list.fit_rules(counted, read_table(spark, root, "labels"), RULE_STATISTICS)
    judged = counted.withColumn("base_failed", F.expr(BASE_FAILED))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & decision_list.verdict(rules)).alias("kept"),
    )


def digest_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Quartile digests of every document and its edited text, and how alike they are."""
    return quartile_digest.edit_report(documents(spark, root, "doc_id", "text")).withColumnRenamed("edited", "edited_sha256")


def mixed_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of equal row count that each hold the mixture of sources."""
    rows = documents(spark, root, "doc_id", "source", "text").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
    )
    sharded = interleaved_shards.interleaved_shards(rows, shards=24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


#: Trusted texts that word weights are learned from, at most; chosen by a hash of their id.
TRUSTED_TEXTS = 50_000


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learned from positives and unlabelled text."""
    docs = documents(spark, root, "doc_id", "text")
    good = read_table(spark, root, "labels").filter((F.col("quality") == 1) & ~held_out("doc_id")).select("doc_id").distinct()
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_TEXTS).withColumn("trusted", F.lit(True))
    # Words are learned from one half of the texts and their use from the other: a text seems trusted to the words it taught.
    for_words = F.xxhash64(F.lit("words"), "doc_id") % 2 == 0
    # The trusted side never has more than TRUSTED_TEXTS ids, so it may be broadcast.
    words = pu_quality.learn_words(docs.filter(~held_out("doc_id") & for_words).join(F.broadcast(chosen), "doc_id", "left"))
    read = docs.select("doc_id", text_counts("text").alias("_counts"), pu_quality.word_evidence(words).alias("_words"))
    counted = with_ratios(stored(read.select("doc_id", "_counts.*", "_words.*"), "text-counts")).withColumn("held_out", held_out("doc_id"))
    learning = counted.filter(~F.col("held_out") & ~for_words).select("doc_id", *SCORE_STATISTICS)
    rows = learning.withColumn("positive", F.lit(0)).union(learning.join(good, "doc_id", "left_semi").withColumn("positive", F.lit(1))).drop("doc_id")
    rows = stored(rows, "quality-rows")
    first = pu_quality.fit(rows, SCORE_STATISTICS, prior=0.5)
    model = pu_quality.fit(rows, SCORE_STATISTICS, pu_quality.estimated_prior(rows, first.score()))
    scored = counted.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix at the target weights takes."""
    docs = documents(spark, root, "doc_id", "source", "text").select("doc_id", "source", balanced_mix.words().alias("size"))
    docs = stored(docs, "document-sizes")
    mixed = balanced_mix.with_copies(docs, balanced_mix.mixing_plan(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from profiles of three quarters of them."""
    docs = documents(spark, root, "doc_id", "text", "lang")
    profiles = language_profiles.fit_profiles(docs.filter(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language_profiles.language(profiles).alias("_found"))
    return found.select("doc_id", "held_out", "_found.*")


#: Labelled documents that the toxicity lexicon learns from, at most; chosen by a hash of their id.
LABELLED_TEXTS = 20_000


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned from labelled ones."""
    docs = documents(spark, root, "doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label")).filter(~held_out("doc_id")).dropna()
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS)
    # The labelled side never has more than LABELLED_TEXTS short rows, so it may be broadcast.
    lexicon = toxic_lexicon.fit_lexicon(docs.join(F.broadcast(chosen), "doc_id"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxic_lexicon.toxicity(lexicon).alias("_found"))
    return scored.select("doc_id", "held_out", "_found.score", (F.col("_found.score") >= 0.3).cast("int").alias("predicted"), "_found.hits")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and distance of every embedding of 64 components."""
    found = threshold_clusters.cluster(read_table(spark, root, "embeddings"), "vec_id", "embedding", dims=64)
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
