"""The whole pipeline over odd rows: what goes, what stays, and that every kept word is packed."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from skytune.llm.token_ids import tokenizer_file


def test_odd_rows_go_through_all_stages(spark, documents, odd_texts, tokenizers_dir, tmp_path):
    rnd = random.Random(12)
    names = ["river", "stone", "cloud", "apple", "horse", "paper", "light", "green", "sound", "table", "winter", "summer"]

    def prose(n):
        return " ".join(rnd.choice(["the", "of", "and"]) if i % 4 == 0 else rnd.choice(names) + str(rnd.randint(0, 999))
                        for i in range(n))

    good, other, lonely = prose(120), prose(150), prose(90)
    # A made-up password.
    texts = [*odd_texts, good, good, f"{other} password: hunter2hunter", (500, prose(3000)), (None, lonely), (None, lonely)]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json", tokenizers_dir))
    found = {}
    for r in sorted(rows, key=lambda r: r.piece):
        found.setdefault(r.doc_id, []).extend(r.ids)
    packed = {i: library.decode(ids[:-1], skip_special_tokens=False) for i, ids in found.items()}
    assert packed[len(odd_texts)] == good and len(odd_texts) + 1 not in packed and packed[None] == lonely
    assert packed[len(odd_texts) + 2] == f"{other} <secret>" and 500 in packed and not {0, 1, 2, 3} & set(packed)


def test_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
