"""What tasks that encode or compare texts keep in memory, over made-up words."""

import numpy as np
import pyarrow as pa

from runoff.llm import bpe_lexicon, minmax_hash
from runoff.llm.queries import tokenizer_definition


def test_encoded_words_stay_few_over_several_jobs(tmp_path):
    definition, most = tokenizer_definition(), 0
    bpe = bpe_lexicon.ByteBpe(definition)
    for job in range(2):
        (tmp_path / f"{job}.npy").write_bytes(bpe_lexicon.compile_lexicon({b" w%d" % job: bpe.merge(b" w%d" % job)}))
        frequent = bpe_lexicon.Lexicon(tmp_path / f"{job}.npy")
        for part in range(6):
            words = {f" {job}{n}" for n in range(part * 50_000, (part + 1) * 50_000)} | {" w0", " w1"}
            known = bpe_lexicon._remembered(definition)
            bpe_lexicon.learn(bpe, frequent, known, words)
            assert words <= known.keys()
            assert all(np.frombuffer(known[word], "<u4").tolist() == bpe.merge(word.encode()) for word in (" w0", " w1"))
            most = max(most, len(known))
    assert most < 500_000


def test_pairs_of_a_large_group_are_returned_in_small_batches():
    texts = [f"one two three four five six seven {n}" for n in range(3_000)]
    pairs = pa.RecordBatch.from_pydict({
        "a": [b"a"] * len(texts), "b": [b"%d" % n for n in range(len(texts))], "text_a": texts[:1] * len(texts), "text_b": texts,
    })
    found = list(minmax_hash._compare(5, 0.5)([pairs]))
    assert max(batch.num_rows for batch in found) <= 1_000
    rows = pa.Table.from_batches(found).to_pylist()
    assert [row["b"] for row in rows] == pairs.column("b").to_pylist()
    assert rows[0]["linked"] and not rows[0]["more"] and all(len(row["more"]) == len(row["less"]) == 1 for row in rows[1:])
