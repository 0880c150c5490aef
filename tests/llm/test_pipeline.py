"""The corpus pipeline on the sample tables."""

import sentencepiece

import corpus_pipeline
from orderlake.llm.corpus import read_table


def test_every_stage_keeps_columns_and_only_drops_rows(spark, sf01, tokenizer_dir):
    docs = read_table(spark, sf01, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, sf01), "pipeline-test")
        assert docs.columns == columns
        assert docs.count() < before.count() or docs.count() == before.count() > 0
        assert docs.exceptAll(before).count() == 0
    encoded = {r["doc_id"]: r for r in corpus_pipeline.encode(spark, docs, sf01).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    kept = docs.select("doc_id", "text").collect()
    assert len(encoded) == len(kept)
    for doc_id, text in kept:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        row = encoded[doc_id]
        assert (row["ids"], row["n_tokens"], row["decoded"]) == (ids, len(ids), model.decode(ids))
