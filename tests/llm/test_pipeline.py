"""The whole way from documents to packed sequences, on made-up texts."""

import random
from collections import defaultdict

import corpus_pipeline
from tests.llm.rows import documents

WORDS = "the of and to in was that for house river water people small great morning under never build letter answer".split()


def test_clean_documents_are_packed_once(spark, tmp_path):
    rnd = random.Random(6)
    clean = {i: " ".join(rnd.choices(WORDS, k=100)) for i in range(90)}
    near = clean[4].split()
    near[50] = "elsewhere"
    other = {100 + i: " ".join("".join(rnd.choices("bcdfghjkqxz", k=6)) for _ in range(100)) for i in range(8)}  # random letters
    other |= {200: clean[3], 201: " ".join(near), 202: "too short", 203: "", 204: None, 205: "again and " * 200}
    documents(spark, [(i, t, "s") for i, t in (clean | other).items()]).write.parquet(f"{tmp_path}/documents.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # A copy may be left as an empty document, which is its end mark alone.
    packed = [r.doc_id for r in rows if r.length > 1]
    assert len(packed) == len(set(packed))
    assert {4 if i == 201 else i for i in packed} == set(clean) and not {4, 201} <= set(packed)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
