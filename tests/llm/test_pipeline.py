"""The corpus pipeline on odd documents, from the stored tables to the mix."""

import corpus_pipeline
from odd_documents import docs, prose, unique_docs

from shelfwork.llm.similar_texts import drop_similar


def test_every_stage_drops_what_it_should(spark, unique_docs, scratch, monkeypatch):
    unique_docs.write.parquet(f"{scratch}/documents.parquet")
    passage = " ".join(prose(2, 90).split()[20:60])
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    outputs, store = [], corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name: outputs.append(store(df, name)) or outputs[-1])
    mix = corpus_pipeline.run(spark, scratch)

    left, gone = {r.doc_id for r in unique_docs.collect()}, []
    for output in outputs[:-1]:
        assert output.columns == unique_docs.columns
        kept = {r.doc_id for r in output.collect()}
        assert output.count() == len(kept) and kept <= left
        gone.append(left - kept)
        left = kept
    # No letters; equal but for white space; one changed word, an added word or other case; the benchmark's passage.
    assert gone == [{18, 21, 24, 33}, {3, 6, 51}, {9, 15, 30}, {12}]

    texts = {r.doc_id: r.text.split() for r in outputs[-2].collect()}
    rows = mix.collect()
    assert rows and {r.doc_id for r in rows} <= left
    for r in rows:
        words = r.text.split()
        assert words and texts[r.doc_id][r.first : r.first + len(words)] == words


def test_one_row_of_each_similar_group_stays(unique_docs):
    rows = {r.doc_id: r for r in unique_docs.collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(r.text) for k, r in rows.items()}
    group = {k: k for k in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    kept = drop_similar(unique_docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(k for k, g in group.items() if k == g)
    assert all(r == rows[r.doc_id] for r in kept)
