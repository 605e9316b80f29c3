"""Convert raw documents to packed token ids in five stages.

Every stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns, regardless of their names. Texts are never truncated, and empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.llm.decontamination import decontaminate
from siptally.llm.jaccard import JaccardJoin
from siptally.llm.queries import (
    balance_corpus,
    train_toxicity_model,
    pack_tokens,
    read_corpus_table,
)
from siptally.llm.tables import store
from siptally.session import build_session

# Spark config key for the token store directory. Scratch space is used if it is unset.
OUTPUT_SETTING = "spark.siptally.corpus.output"


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the input in a ``row`` struct to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on this corpus and its labels, and keep documents scoring below 0.7.

    Scores depend only on the text (null is treated as empty), so duplicates get the same result.
    """
    scored = train_toxicity_model(spark, docs, sf_dir).score(_wrap_rows(docs, "text"))
    return scored.filter("predicted = 0").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Null ids sort last and ties are broken by a hash of the text. Documents without words are all
    kept, and identical rows are deduplicated.
    """
    return JaccardJoin(docs).one_per_group()


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove long benchmark passages from the rest.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    uncontaminated = decontaminate(
        _wrap_rows(docs, "doc_id", "text"), benchmark
    ).filter("NOT contaminated")
    clean_row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        clean_row = clean_row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_hit") > 0, clean_row).otherwise(F.col("row"))
    return uncontaminated.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources, languages and topics.

    The sample keeps half of the words; a stratum too small to fill its quota is kept in full.
    A null source or language is a separate stratum. Documents without words have zero weight but
    are sampled like any other, and duplicate rows are kept or dropped together.
    """
    _, topics, mixture = balance_corpus(docs)
    profiles = topics.assign_texts(_wrap_rows(docs, "doc_id", "text", "source", "lang"))
    return mixture.sample(profiles).filter("selected").select("row.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's position, length and checksum.

    Every row is written, with null ids last. Null or empty text is encoded as just the end token.
    """
    return pack_tokens(docs, spark.conf.get(OUTPUT_SETTING, None))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result as Parquet in shared scratch space."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token store"
    )
    args = parser.parse_args(argv)
    packed = run(build_session(settings={OUTPUT_SETTING: args.output}), args.data)
    doc_count, token_count = packed.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{doc_count} documents, {token_count} tokens in {args.output}")


if __name__ == "__main__":
    main()
