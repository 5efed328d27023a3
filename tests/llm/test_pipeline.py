from collections import Counter

import corpus_pipeline
from siftmill.llm.tables import DOCUMENTS
from siftmill.workspace import materialize_as_table
from tests.comparing import rows
from tests.llm.texts import generate_text, write_table


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    # The email address is synthetic test data.
    texts = [generate_text(seed, 300) for seed in range(20)]
    texts += [
        texts[0],
        texts[1].replace(" ", "  "),
        "too short",
        texts[2].upper(),
        None,
    ]
    texts += [f"{generate_text(30, 300)} ann@mail.example"]
    documents = [
        {"doc_id": doc_id, "text": text, "source": "ba"[doc_id % 2]}
        for doc_id, text in enumerate(texts)
    ]
    write_table(tmp_path, DOCUMENTS, documents)
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    doc_counts = Counter(row.doc_id for row in encoded_rows)
    assert doc_counts.keys() <= {*range(20), 25}
    assert all(doc_counts[doc_id] == 2 for doc_id in [*range(1, 20, 2), 25])
    assert sum(doc_counts[doc_id] for doc_id in range(0, 20, 2)) in (9, 10)
    # The three words before the email address occur nowhere else, so they are masked too.
    unmasked = "ththonß bleßin ßoureß. ann@mail.example"
    masked = "th* bl* ßo*. [EMAIL]"
    assert texts[25].endswith(unmasked)
    for row in encoded_rows:
        assert row.text == texts[row.doc_id].replace(unmasked, masked)
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids


def test_stages_preserve_schema_for_edge_case_rows(spark, corpus, cluttered):
    *document_stages, (_, encode) = corpus_pipeline.STAGES
    docs_df = cluttered
    for _, stage in document_stages:
        output_df = materialize_as_table(stage(spark, docs_df, corpus))
        assert output_df.dtypes == cluttered.dtypes
        assert (
            set()
            < set(rows(output_df, "doc_id", "source"))
            <= set(rows(docs_df, "doc_id", "source"))
        )
        docs_df = output_df
    assert rows(encode(spark, docs_df, corpus), "doc_id", "text") == rows(
        docs_df, "doc_id", "text"
    )


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
