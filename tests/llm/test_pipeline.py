import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from dockledger.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    PIECE_VOCABULARY,
    resolve_vocabulary_path,
)
from tests.llm.support import generate_random_words


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The insult and the email address are synthetic test data.
    clean_texts = {
        n: " ".join(generate_random_words(100, n)) for n in range(20, 120)
    } | {120: None, 121: ""}
    benchmark_text = " ".join(generate_random_words(20, 500))
    texts = clean_texts | {
        n: " ".join([*generate_random_words(30, n), "dolt"]) for n in range(10)
    }
    texts |= {
        10: f"{clean_texts[20]} dolt",
        200: clean_texts[21],
        201: f"{clean_texts[22]} more",
    }
    texts |= {202: f"Quiz: {benchmark_text}", 203: "Mail pat@example.org today"}

    docs_pdf = pd.DataFrame(texts.items(), columns=["doc_id", "text"]).assign(
        lang="en", source="web"
    )
    docs_pdf.assign(n_chars=docs_pdf.text.str.len().astype("Int64")).to_parquet(
        DOCUMENTS.path(tmp_path)
    )
    labels_pdf = pd.DataFrame({"doc_id": [*range(10), *range(30, 120)]})
    labels_pdf.assign(toxic=(labels_pdf.doc_id < 10).astype("int32")).to_parquet(
        LABELS.path(tmp_path)
    )
    pd.DataFrame({"item_id": [1], "text": [benchmark_text]}).to_parquet(
        BENCHMARK.path(tmp_path)
    )

    docs_df = input_df = DOCUMENTS.read(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.where("n_chars <> length(text)").isEmpty()
        )
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")

    processor = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(None, PIECE_VOCABULARY)
    )
    # The two words around the email address occur in no other document, so they could re-identify it.
    expected = clean_texts | {203: "ma* [EMAIL] to*"}
    assert dict(docs_df.select("doc_id", "token_ids").collect()) == {
        doc_id: None if text is None else processor.encode(text)
        for doc_id, text in expected.items()
    }


@pytest.fixture
def empty_corpus(spark, tmp_path) -> str:
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        spark.createDataFrame([], table.schema).write.parquet(table.path(tmp_path))
    return str(tmp_path)


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
