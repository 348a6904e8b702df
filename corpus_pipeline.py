"""Process raw documents into token shards in training order.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

`<data>` contains the documents, labels and benchmark tables. Each stage writes its result as
Parquet under `<output>` for the next stage to read, so rerunning with the same output resumes after
the last completed stage. The marker file `<output>/<stage>.done` names a completed stage's
directory, which holds the result in `rows`. The last stage also writes token shards to `tokens`.
"""

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.documents import read_corpus_table
from orderloom.llm.mixing import mixed_documents
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.queries import toxicity_model, training_mix, write_for_training
from orderloom.llm.staging import stored
from orderloom.llm.toxicity import drop_toxic
from orderloom.session import build_session, generate_output_path
from orderloom.sources.files import Files


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark word 10-gram or an entire shorter benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, truncating those that are only partly used."""
    return mixed_documents(docs, training_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the token shards and return an index of each sequence's slot and documents."""
    return write_for_training(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents and return the result of the last one."""
    output = output or generate_output_path(spark)
    files = Files(spark, output)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        marker = f"{name}.done"
        if not files.exists(marker):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            options = (
                {"output": f"{output}/{attempt_dir}/tokens"}
                if stage is write_tokens
                else {}
            )
            stored(
                stage(spark, docs, sf_dir, **options), f"{output}/{attempt_dir}/rows"
            )
            files.publish(marker, attempt_dir)
        docs = spark.read.parquet(f"{output}/{files.read(marker)}/rows")
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument("output", help="a folder that all executors share")
    arguments = parser.parse_args()
    index_df = run(
        build_session("corpus pipeline"), arguments.data, output=arguments.output
    )
    print(f"{index_df.count()} sequences are ready under {arguments.output}")


if __name__ == "__main__":
    main()
