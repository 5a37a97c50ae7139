"""Queries that run each operator on a full corpus table with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm import (
    archive,
    exact_dedup,
    extraction,
    jaccard_join,
    language_model,
    mixing,
    neighbours,
    packing,
    pii,
    toxicity,
    warc,
)
from curbflow.llm.corpus import held_out, read_table
from curbflow.llm.lexicon import Lexicon
from curbflow.llm.pii_candidates import STRICT_GENERATORS
from curbflow.llm.pii_examples import generate_synthetic_examples
from curbflow.llm.tokens import read_tokenizer_definition
from curbflow.scratch import create_scratch_folder, checkpoint_to_parquet

MIX_PARAMS = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}
TOKENIZER, END_ID = "word_bpe_49k.json", 2
TOXICITY_FOLD = {"folds": 4, "fold": 2}
LANGUAGE_MODEL_FOLD = {"folds": 7, "fold": 2}
PII_EXAMPLE_COUNT = 6000


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the data mix.

    Sources are weighted 3, 1, 2 in turn and share a budget of 150% of the corpus word count. Each document is
    sampled at most twice.
    """
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), **MIX_PARAMS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document: counts and a digest of the strict matches, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strict_spans = F.filter("spans", lambda span: span.strict)
    detector = pii.train_detector(generate_synthetic_examples(spark, PII_EXAMPLE_COUNT))
    return pii.find_personal_data(
        read_table(spark, data_dir, "documents"), detector
    ).select(
        "doc_id",
        *(count_matches(generator.kind) for generator in STRICT_GENERATORS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 4096 tokens and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_split(
        docs,
        read_tokenizer_definition(TOKENIZER, tokenizer_dir),
        END_ID,
        with_ids=False,
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
    return packing.pack(chunks, expected_rows=docs.count()).select(*columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and recurrent models trained on six of seven folds."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), held_out(**LANGUAGE_MODEL_FOLD)
    )


def corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the corpus labels, holding out one of four folds."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(**TOXICITY_FOLD))
    return toxicity.learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), corpus_lexicon(spark, data_dir)
    )
    return scores.select(
        "doc_id", held_out(**TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def archived_pages(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the pages to a content-addressed archive, restore it to WARC files and read the pages back.

    The outputs remain in ``archive`` and ``warc`` under ``destination``, which defaults to a scratch folder.
    """
    folder = destination or create_scratch_folder(spark)
    archive.write_archive(
        warc.build_page_records(read_table(spark, data_dir, "pages")),
        f"{folder}/archive",
    )
    warc.write_files(archive.read_archive(spark, f"{folder}/archive"), f"{folder}/warc")
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = checkpoint_to_parquet(
        warc.read_files(spark, f"{folder}/warc")
        .withColumns(payload_columns)
        .drop("header", "payload")
    )
    return warc.resolve_revisits(records, *payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id as the one to keep."""
    return exact_dedup.mark_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_main_text(pages, extraction.train_labeller(pages))
