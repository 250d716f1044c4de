"""Named queries that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.llm.language import LanguageModel
from faultsmith.llm.mixing import plan_mix
from faultsmith.llm.near_duplicates import duplicate_classes
from faultsmith.llm.packing import pack_pieces
from faultsmith.llm.passages import remove_repeated_passages
from faultsmith.llm.quality import QualityModel
from faultsmith.llm.repeated_windows import remove_repeated_windows
from faultsmith.llm.secrets import BASE_RULES, find_secrets
from faultsmith.llm.tokenizing import tokenize_pieces
from faultsmith.llm.top_k import quantise, top_inner_products
from faultsmith.parallelism import repartition_small_scan
from faultsmith.sources.tables import load_table

QUALITY_CUTOFF = 0.3
EMBEDDING_SCALE = 1024
QUERY_SPACING = 100

EMBEDDING_NEIGHBOURS_SQL = f"""
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({EMBEDDING_SCALE} * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM usable asking JOIN usable other ON other.vec_id <> asking.vec_id
    WHERE asking.vec_id % {QUERY_SPACING} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out the labels of one of five folds from training."""
    documents = load_documents(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = QualityModel.fit(
        documents, load_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(load_documents(spark, data_dir))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the placement of every piece of ``documents``, with a checksum instead of the token ids."""
    return pack_pieces(
        tokenize_pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, and flag the one to keep in each class."""
    classes = duplicate_classes(load_table(spark, data_dir, "documents"))
    return classes.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default source mix."""
    plan = plan_mix(load_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of those matched by the base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are exact or near duplicates of text in an earlier document."""
    cleaned = remove_repeated_passages(load_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", *_span_totals(), "source_ids", "text")


def deduplicated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte windows, with a digest of the remaining text."""
    cleaned = remove_repeated_windows(load_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", *_span_totals(), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of three folds from training."""
    documents = load_documents(spark, data_dir)
    held_out = _fold_id(3) == 1
    predictions = LanguageModel.fit(documents.where(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantised inner product, excluding self-matches."""
    embeddings = load_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), EMBEDDING_SCALE).alias("vector")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_SPACING == 0), vectors
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _span_totals() -> list[Column]:
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return [n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans")]
