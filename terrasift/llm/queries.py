"""The corpus operators applied to a folder's tables, one function per result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm import (
    bpe, code_search, language_model, near_copies, quality_classifier, quality_rules, secret_scan, source_mix,
    suffix_repeats, token_counts, whitening, word_repeats,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left after removing passages of 13 words seen in an earlier one."""
    kept = word_repeats.drop_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", F.col("n_units").alias("n_words"), "n_removed",
                       _sha256("kept").alias("kept_sha256"), "n_spans")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left after removing strings of 50 bytes seen in an earlier one."""
    kept = suffix_repeats.drop_repeated_strings(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       _sha256("kept").alias("kept_sha256"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them."""
    encoded = bpe.encode_and_decode(documents(spark, data_dir).select("doc_id", "text"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_per_document(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of each document, and whether they exceed a model's context."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return (token_counts.count_tokens(sized).drop("text")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def near_copies_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of each document; the smallest id of a group is kept."""
    return (near_copies.near_copy_groups(documents(spark, data_dir))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def model_scores(spark: SparkSession, data_dir: str, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """Log-probabilities of all documents under a model that hasn't seen the held-out fold."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    docs = documents(spark, data_dir).select("doc_id", "text").withColumn("held_out", fold == held_out_fold)
    model = language_model.train(docs.where("not held_out"))
    return language_model.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether the rules keep it."""
    judged = quality_rules.judge(documents(spark, data_dir).select("doc_id", "text")).drop("text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good: of high quality and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    return quality_classifier.classify(documents(spark, data_dir), labels).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The nearest binary codes of every 50th embedding, among all embeddings."""
    codes = code_search.sign_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet")).select("vec_id", "code")
    return code_search.nearest_codes(codes, codes.where(F.col("vec_id") % every == 0), id_col="vec_id")


#: Target weights of the mixture; values not named weigh 1.
MIX_WEIGHTS = {"domain": {"long form": 3.0, "short form": 2.0}, "lang": {"en": 4.0, "fr": 2.0}, "source": {}}
LONG_FORM_CHARS = 4000


def with_domain(docs: DataFrame) -> DataFrame:
    long_form = F.length("text") >= LONG_FORM_CHARS
    return docs.withColumn("domain", F.when(long_form, "long form").otherwise("short form"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of a training mixture as large as the corpus, read up to four times."""
    docs = with_domain(documents(spark, data_dir).select("doc_id", "text", "lang", "source"))
    return source_mix.mix_sources(docs, ["domain", "lang", "source"], MIX_WEIGHTS, 1.0, 4).drop("text")


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each common kind, and where all of them are."""
    found = secret_scan.find_secrets(documents(spark, data_dir).select("doc_id", "text")).drop("text")
    common = ["assign", "access", "hex"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    return found.select("doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in common),
                        F.sha2(listed(of_kind(*common)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the four leading components, one row per component."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    white, model = whitening.whiten(vectors)
    explained = [] if model is None else [float(v) / model.total_variance for v in model.variances]
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else None).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.get(F.lit(explained).cast("array<double>"), F.col("place")).alias("explained"),
                    F.lit(model.identity_error if model else None).cast("double").alias("identity_error")))
