"""Jobs over a folder of tables: each takes (spark, data_dir) and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    byte_bpe,
    decontamination,
    interpolation,
    language,
    line_runs,
    near_duplicates,
    page_text,
    secret_scan,
    toxicity,
    vector_search,
)
from riskframe.llm.storage import read_table


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    ``n_split`` counts tokens that begin inside a character.
    """
    vocabulary = byte_bpe.read_vocabulary()
    encode, decode = byte_bpe.encoder(vocabulary), byte_bpe.decoder(vocabulary)
    tokens = read_table(spark, data_dir, "documents").select("doc_id", encode("text").alias("tokens"))
    ids = F.col("tokens.ids")
    return tokens.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(ids), 256).alias("decoded_sha256"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many were dropped as repeated, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_runs.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of credentials in each document: counts, a digest of the strong parts and all spans."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(kind.name) for kind in secret_scan.KINDS])
    strong = [n for n, kind in enumerate(secret_scan.KINDS) if kind.strong]

    def count(number: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *[count(n).alias(f"n_{secret_scan.KINDS[n].name}") for n in strong],
        F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(strong))).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by whole-number inner product, of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out), language.read_pieces())
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    text = pages.select("page_id", "url", page_text.extract_text("html").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


TOXIC = 0.15  # a document is toxic from this probability on; clean ones stay far below


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of good quality and of toxicity for every document, and whether it is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.train(docs, read_table(spark, data_dir, "labels"), ["quality", "toxic"])
    scored = docs.select("doc_id", toxicity.scorer(chain)("text").alias("p"))
    return scored.select("doc_id", F.col("p.quality").alias("quality_score"), F.col("p.toxic").alias("toxic_score"),
                         (F.col("p.toxic") >= TOXIC).alias("toxic"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count of every document and the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word model; a seventh of them is never counted."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return interpolation.score_texts(read_table(spark, data_dir, "documents"), held_out)
