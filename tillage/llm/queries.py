"""Jobs that run each operator with production settings on a directory of ``<table>.parquet`` sources."""

from __future__ import annotations

from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.embeddings import find_duplicate_vectors
from tillage.llm.jaccard import find_similarity_groups
from tillage.llm.language import fit_language_model, identify_languages
from tillage.llm.mixing import MixPlan, plan_mix, round_robin_weights
from tillage.llm.packing import bucket_chunks, chunk_documents
from tillage.llm.quality import evaluate_quality
from tillage.llm.shards import verify_shards, write_shards
from tillage.llm.tokens import ByteBpe, count_tokens
from tillage.llm.urls import ALLOW, BLOCK, UrlRule, evaluate_urls, build_site_rules
from tillage.operators.frames import alias_columns
from tillage.operators.scratch import new_scratch_path

EOS_TOKEN_ID = 1

SITES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

# Non-content pages to block when no site rule matches.
BLOCKED_PAGE_RULES = (
    UrlRule(
        "account page",
        BLOCK,
        [
            f"**/{page}{suffix}"
            for page in ("login", "signup", "cart")
            for suffix in ("", "/**")
        ],
    ),
    UrlRule(
        "site tooling",
        BLOCK,
        ["**/wp-admin/**", "**/cgi-bin/**", "*/robots.txt", "*/sitemap*.xml"],
    ),
    UrlRule(
        "not text",
        BLOCK,
        [
            f"**/*.{ext}"
            for ext in ("css", "js", "gif", "jpg", "png", "mp?", "zip", "exe")
        ],
    ),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def load_sql_definition(name: str) -> str:
    """Load the reference DuckDB query that defines a job's expected result over the source tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the words in ``docs``, with round-robin source weights 5, 2, 1 and a two-epoch cap."""
    return plan_mix(docs, round_robin_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding a quarter of the documents out of training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's sampled word count in the training mix, with its source's size and target."""
    return plan_training_mix(read_table(spark, source_dir, "documents")).report()


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return find_similarity_groups(
        read_table(spark, source_dir, "documents"), width=3, similarity=0.9
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster each label's vectors connected by a cosine similarity of at least 0.98, keeping the first per cluster."""
    return find_duplicate_vectors(
        read_table(spark, source_dir, "embeddings"), min_cosine=0.98
    )


def training_shards(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as token shards in training order, then read them back and return one row per slot."""
    folder = folder or new_scratch_path(spark, "shards")
    tokenizer = ByteBpe.load()
    write_shards(
        read_table(spark, source_dir, "documents"),
        folder,
        tokenizer,
        tokenizer.special_ids["<|endoftext|>"],
    )
    return verify_shards(spark, folder)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to rules on its canonical URL."""
    site_rules = build_site_rules(SITES)
    canonical_rules = [
        replace(rule, name=f"respelled {rule.name}") for rule in site_rules
    ]
    evaluated = evaluate_urls(
        read_table(spark, source_dir, "pages"),
        [*canonical_rules, *BLOCKED_PAGE_RULES],
        as_written=site_rules,
    )
    rule_name = F.col("rule")
    is_site_rule = rule_name.isin([site for _, site in SITES])
    return evaluated.withColumns(
        {
            "rule": F.when(is_site_rule, rule_name),
            "page_kind": F.when(~is_site_rule, rule_name),
        }
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's quality signals and apply rules with a bounded false rejection rate per language."""
    evaluated = evaluate_quality(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "labels"),
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *[name for name in evaluated.columns if name not in leading_cols]
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the power-of-two chunks of all documents, each as a separate sequence with a checksum of its token ids."""
    chunks = chunk_documents(
        read_table(spark, source_dir, "documents"),
        ByteBpe.load(),
        EOS_TOKEN_ID,
        dtype="<u4",
    )
    checksummed = chunks.select(
        "doc_id",
        "start",
        "length",
        *alias_columns(ids_crc32=F.crc32("ids")),
        "doc_tokens",
    )
    offset = F.lit(0).cast("bigint").alias("offset")
    return bucket_chunks(checksummed).select(
        *checksummed.columns, "sequence_id", offset, "batch"
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    return count_tokens(
        read_table(spark, source_dir, "documents"), ByteBpe.load(), limit=512
    )
