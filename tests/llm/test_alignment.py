import functools
import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelwise.llm import alignment, token_links
from panelwise.llm.alignment import Fragment, Open

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_files = pytest.mark.skipif(not os.path.exists(PIECES), reason="needs the tokenizer files")
# Made up for the test: odd spaces, special tokens' strings, a character that one side cannot spell again, long texts.
TEXTS = [
    None, "", " ", "a", "Tokenisation isn't  easy: 12,345 数据!", "</s><|endoftext|> <0x41>", "has ▁ inside", "🎈\n\n\n  x", "=" * 3000, "one two",
    "naïve café words, and more of them. " * 6000, "数据处理很有意思" * 12_000, "x" * 70_000 + " ▁", "abc\n" * 20_000,
]


def plain_version(rows):
    """The same result with whole texts, the libraries' own calls and plain loops."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(BYTES)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    letters = alignment._byte_letters()
    out, holders = [], Counter()
    for doc_id, text in rows:
        raw = (" " + text).encode() if text else b""
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in (first.encode(" " + text, add_special_tokens=False).ids if text else [])]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in (second.encode(text) if text else [])]
        if b"".join(t for _, t in a) != raw or b"".join(t for _, t in b) != raw:
            a = b = []
        ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), range(1, len(side) + 1))) for side in (a, b)]
        groups, x, y = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append(([i for i, _ in a[x:ends[0][end]]], [i for i, _ in b[y:ends[1][end]]]))
            x, y = ends[0][end], ends[1][end]
        links = Counter()
        for left, right in groups:
            for i, n in Counter(left).items():
                for j, m in Counter(right).items():
                    links[i, j] += n * m
        holders.update(links.keys())
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        out.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if written else ""))
    highest = defaultdict(int)
    for (i, _), n in holders.items():
        highest[i] = max(highest[i], n)
    return [
        (doc_id, n_a, n_b, n_groups, sum(links.values()), digest, sum(n for p, n in links.items() if holders[p] == highest[p[0]]), sum(n * holders[p] for p, n in links.items()))
        for doc_id, n_a, n_b, n_groups, links, digest in out
    ]


@needs_files
def test_links_equal_plain_version(spark):
    rows = [(i if i % 5 else None, t) for i, t in enumerate(TEXTS + TEXTS[:12])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, pairs string")
    got = token_links.link_documents(docs, BYTES, PIECES).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_version(rows)))
    aligned = {r["doc_id"]: r for r in alignment.aligned_tokens(docs.filter("doc_id < 14"), BYTES, PIECES).collect()}
    assert all(len(aligned[r["doc_id"]]["b"]) == r["n_b"] == sum(aligned[r["doc_id"]]["b_size"]) for r in got if r["doc_id"] in aligned and r["doc_id"] < 12)
    assert token_links.link_documents(docs.limit(0), BYTES, PIECES).count() == 0


@needs_files
def test_every_document_of_the_table(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = token_links.linked_tokens(spark, odd_dir, FOLDER).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_version(rows)))


def flat(fragment):
    return repr([[v.tolist() for v in vars(x).values()] for x in (fragment.head, fragment.groups, fragment.tail)] + [fragment.cut])


def test_joining_fragments_is_associative_and_complete():
    rng = np.random.default_rng(3)
    for _ in range(300):
        size = int(rng.integers(5, 60))
        a_end, b_end = (np.unique(np.append(rng.integers(1, size + 1, int(rng.integers(1, size))), size)) for _ in range(2))
        a, b = rng.integers(0, 9, len(a_end)), rng.integers(0, 9, len(b_end))
        a_cut, b_cut = (np.sort(rng.integers(0, len(x) + 1, 3)).tolist() for x in (a, b))  # each side is cut in places of its own
        parts = [
            Fragment.of(Open(a[i:j], a_end[i:j], b[k:m], b_end[k:m]))
            for i, j, k, m in zip([0, *a_cut], [*a_cut, len(a)], [0, *b_cut], [*b_cut, len(b)])
        ]
        whole = Fragment.of(Open(a, a_end, b, b_end))
        assert flat(functools.reduce(lambda x, y: x + y, parts)) == flat(whole) == flat(parts[0] + (parts[1] + (parts[2] + parts[3])))
        assert flat(Fragment() + whole) == flat(whole) == flat(whole + Fragment())
        assert whole.closed().a.tolist() == a.tolist() and whole.closed().b_size.sum() == len(b)
