import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import row_multiset, create_df, random_text
from tidemark.files.scratch import materialize
from tidemark.llm.queries import load_multilingual_tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text(999, 15)
# Synthetic email address, not real PII.
EMAIL_ADDRESS = "jo.doe@example.com"


def document(doc_id, text):
    return doc_id, text, None, "web", None if text is None else len(text)


def low_quality_text(seed):
    return random_text(seed, 60).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 40)) for n in range(60)]
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = create_df(spark, [(1, PASSAGE)], "item_id long, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        document(n, random_text(n, 60) if n < 40 else low_quality_text(n))
        for n in range(61)
    ]
    rows += [
        document(100, random_text(1, 60)),
        document(101, random_text(2, 60) + " more"),
        rows[3],
    ]
    rows += [
        document(102, f"{random_text(102, 60)} {PASSAGE}"),
        document(103, f"{random_text(103, 60)} {EMAIL_ADDRESS}"),
    ]
    rows += [
        document(None, random_text(104, 60)),
        document(105, None),
        document(106, ""),
    ]
    rows += [document(107, random_text(107, 250_000))]
    docs_df, dropped_ids = create_df(spark, rows, DOCUMENTS_SCHEMA), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
        dropped_ids.append(
            sorted(
                n
                for (n,) in (
                    row_multiset(docs_df, "doc_id") - row_multiset(output_df, "doc_id")
                ).elements()
            )
        )
        docs_df = create_df(spark, output_df.collect(), DOCUMENTS_SCHEMA)
    assert dropped_ids == [list(range(40, 61)), [3, 100, 101], [102], []]

    texts = dict(docs_df["doc_id", "text"].collect())
    assert "@" in texts[103] and EMAIL_ADDRESS not in texts[103] and texts[105] is None
    token_rows = corpus_pipeline.encode_tokens(spark, docs_df, folder).collect()
    decoded = load_multilingual_tokenizer().decode(
        pa.array([row.token_ids for row in token_rows])
    )
    assert decoded.to_pylist() == [
        (texts.pop(row.doc_id) or "").encode() for row in token_rows
    ]
    assert not texts


def test_pipeline_handles_empty_input(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    assert tokens_df.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert tokens_df.isEmpty()
