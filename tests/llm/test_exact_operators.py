"""Repeated passages, aligned tokens and hash trees against plain versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from headway.llm import alignment, manifest, repeats

DOCS = "doc_id long, text string, lang string, source string, n_chars int, id string, hash string"


def made_up(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 9))) for _ in range(120))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with shared passages, copies, monotonous texts, nulls, and columns whose names the operators use inside."""
    shared, other = made_up(1), made_up(2)
    texts = [
        None,
        "",
        "Short",
        shared,
        shared,
        made_up(3) + shared[50:550] + made_up(4),
        "x" + shared[60:520] + "Y" + other,
        other[100:],
        "a" * 3000,
        "ab " * 400,
        made_up(5) + "\n" + made_up(5),
        "two  spaces, a tab\tand a line\nend ▁ <|endoftext|> </s>",
        "Résumé 東京 🙂 it's 1,234 " * 3,
        " x 　 y",
        "word " * 2000 + "END",
    ]
    rows = [(i * 3, t, (None, "de", "en")[i % 3], None if i == 4 else "web", i, "own", "own") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path, {r[0]: r for r in rows}


def without_repeats(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    counts = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for key, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            gone[i : i + length] |= counts[t[i : i + length]] > 1
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(t) else 0
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        out[key] = (len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_go_to_the_byte(spark, folder):
    path, rows = folder
    got = {r[0]: tuple(r)[1:] for r in repeats.documents_without_repeats(spark, path).collect()}
    want = without_repeats({k: (r[1] or "").encode() for k, r in rows.items()}, 400)
    assert got == want
    assert sum(w[1] > 0 for w in want.values()) >= 8


def test_repeated_rows_lose_what_they_share(spark):
    docs = spark.createDataFrame([(1, made_up(1)), (1, made_up(1)), (1, made_up(2)), (None, None)], "doc_id long, text string")
    found = repeats.cut_repeats(docs).collect()
    assert len(found) == 2
    assert all(bytes(r["kept"]) == b"" and len(r["spans"]) == 1 for r in found)


def aligned(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Counts and groups by a walk along both token lists."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    as_byte = alignment._written_bytes()
    found: dict[int, tuple | None] = {}
    for key, text in texts.items():
        whole = f" {text}".encode()
        a, b = a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [bytes(as_byte[c] for c in a_model.id_to_token(i)) for i in a]
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found[key] = None
            continue
        a_end, b_end = np.cumsum([*map(len, a_bytes)]), np.cumsum([*map(len, b_bytes)])
        a_start, b_start = a_end - [*map(len, a_bytes)], b_end - [*map(len, b_bytes)]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if a_start[i] < b_end[j] and b_start[j] < a_end[i]]
        groups, start = [], 0
        for end in sorted({*a_end} & {*b_end}):
            sides = [[str(i) for i, e in zip(ids, ends, strict=True) if start < e <= end] for ids, ends in ((a, a_end), (b, b_end))]
            groups.append("|".join(map(",".join, sides)))
            start = end
        found[key] = len(a), len(b), groups, links
    docs = Counter(pair for f in found.values() if f for pair in set(f[3]))
    best = Counter()
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    return {
        key: (f[0], f[1], len(f[2]), len(f[3]), sum(docs[p] == best[p[0]] for p in f[3]), sum(docs[p] for p in f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest())
        if f
        else (0, 0, 0, 0, 0, 0, "")
        for key, f in found.items()
    }


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
@pytest.mark.parametrize("sent_pairs", [alignment.SENT_PAIRS, 5])
def test_aligned_tokens(spark, folder, monkeypatch, sent_pairs):
    path, rows = folder
    monkeypatch.setattr(alignment.align_documents, "__defaults__", (sent_pairs,))
    got = {r[0]: tuple(r)[1:] for r in alignment.document_alignments(spark, path).collect()}
    want = aligned({k: r[1] for k, r in rows.items()})
    assert got == want
    assert 2 <= sum(w[0] == 0 for w in want.values()) < 6


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, at = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append(("".join(nodes[i // 8 * 8 : i]), "".join(nodes[i + 1 : i // 8 * 8 + 8])))
        at = [i // 8 for i in at]
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 4])
def test_hash_tree(spark, tmp_path, monkeypatch, levels):
    """Parts of 1, 8, 9 and 129 rows; blocks of one level make the tree grow over several rounds."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    parts = {None: 9, "": 1, "en": 129, "Ω": 8}
    rows = [(i * 7 % 1000, lang, None if i % 5 == 0 else "web", i, None if i % 11 == 0 else f"Text {i} É") for i, lang in enumerate(x for x, n in parts.items() for _ in range(n))]
    spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in manifest.document_proofs(spark, str(tmp_path)).collect()}
    by_part = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: r[0]) for lang in parts}
    trees = {lang: plain_tree([row_hash(r[0], r[2], r[1], r[3], r[4]) for r in found]) for lang, found in by_part.items()}
    root, upper = plain_tree([t[0] for t in trees.values()])
    assert len(got) == len(rows)
    for (lang, found), up in zip(by_part.items(), upper, strict=True):
        for (key, _, source, n, text), path in zip(found, trees[lang][1], strict=True):
            changed = text.replace("T", "t") if text and zlib.crc32(str(key).encode()) % 3 == 0 else text
            node = row_hash(key, source, lang, n, changed)
            for left, right in path + up:
                node = sha(left + node + right)
            proof = sha("".join(left + right for left, right in path + up))
            assert got[key] == (row_hash(key, source, lang, n, text), trees[lang][0], root, proof, node, node == root)
            assert (node == root) == (changed == text)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    for job in (repeats.documents_without_repeats, alignment.document_alignments, manifest.document_proofs):
        assert job(spark, str(tmp_path)).count() == 0
