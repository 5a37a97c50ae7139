"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from curbflow.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from curbflow.llm.corpus import read_table
from curbflow.llm.queries import END_ID, MIX_PARAMS, TOKENIZER, corpus_lexicon
from curbflow.llm.tokens import read_tokenizer_definition
from curbflow.scratch import checkpoint_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, corpus_lexicon(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, using each document at most twice. Duplicates keep their id."""
    return mixing.mix_sources(docs, **MIX_PARAMS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of at most 4096 tokens."""
    chunks = packing.tokenize_and_split(
        docs, read_tokenizer_definition(TOKENIZER), END_ID
    )
    return packing.pack(chunks, expected_rows=docs.count())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
