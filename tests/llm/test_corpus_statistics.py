"""Tokenizer alignment, collocations and embedding links against brute force, on made-up rows."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest

from corater.llm import alignment, collocations, embedding_dedup, tokens

SCHEMA = "doc_id long, text string, lang string, phrase string, row int"


def texts():
    """Invented words with repeated phrases, odd white space, long runs and one long text."""
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abdeilnorst"), random.integers(2, 7))) for _ in range(40)]
    prose = [" ".join(random.choice(words, 80, p=np.arange(40, 0, -1) / 820)) for _ in range(60)]
    fixed = [f"{p}, the New  York\tTimes said. new york {p[:9]}\n\nDr x" for p in prose[:45]]
    odd = [None, "", " ", "  a", "a ", "a\tb\tc\n\n\nd", "a▁b", "<|endoftext|> </s> x", "\0 a", "é́ 日本  x\r\n ", "=" * 3000 + " " * 700 + "." * 999, "New York. york; new"]
    return [*prose, *fixed, *odd, *odd[:3], " ".join(random.choice(words, 9_000))]


@pytest.fixture(scope="module")
def docs(spark):
    kinds = ["en", None, "en", "und", "de"]
    return spark.createDataFrame([(n, t, kinds[n % 5], "p", 1) for n, t in enumerate(texts())], SCHEMA)


def test_collocations(docs):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for row in docs.collect():
        lang = row.lang or "und"
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), row.text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    want = []
    for lang, found in counts.items():
        common = {p: a for p, a in found.items() if len(p) > 1 and a >= 12}
        absorbed = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * found[p[i:j]]}
        rows = []
        for phrase, a in common.items():
            if phrase not in absorbed:
                score, cut = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        want += [(lang, n, p.decode(), -a, left, right, total[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(rows)[:50], 1)]
    got = collocations.collocations(docs, min_count=12, top=50)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 60
    assert any(row[2] == "the new york times said" or "york" in row[2] for row in want)


def test_collocations_of_nothing(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.where("text is null or text = ''"), min_count=1).count() == 0


def test_alignment(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = tokens.default_tokenizer(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    a_side, b_side = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a_side.encode_special_tokens = True
    byte_of = {name: number for number, name in enumerate(_byte_names())}

    def piece_bytes(name):
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode()

    groups, held = {}, collections.Counter()
    for row in docs.collect():
        source, groups[row.doc_id] = " " + (row.text or ""), []
        a, b = a_side.encode(source, add_special_tokens=False).ids, b_side.encode(row.text or "")
        a_bytes = [bytes(byte_of[c] for c in a_side.id_to_token(n)) for n in a]
        b_bytes = [piece_bytes(b_side.id_to_piece(n)) for n in b]
        if not row.text or {b"".join(a_bytes), b"".join(b_bytes)} != {source.encode()}:
            continue
        a_ends, b_ends = (np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes))
        start = (0, 0)
        for end in sorted(set(a_ends) & set(b_ends)):
            stop = a_ends.index(end, start[0]) + 1, b_ends.index(end, start[1]) + 1
            groups[row.doc_id].append((a[start[0] : stop[0]], b[start[1] : stop[1]]))
            start = stop
        held.update({(x, y) for left, right in groups[row.doc_id] for x in set(left) for y in set(right)})
    most = collections.Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    want = []
    for doc, parts in groups.items():
        links = collections.Counter()
        for left, right in parts:
            for x, n in collections.Counter(left).items():
                for y, m in collections.Counter(right).items():
                    links[x, y] += n * m
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in parts)
        digest = hashlib.sha256(written.encode()).hexdigest() if parts else ""
        sizes = sum(len(left) for left, _ in parts), sum(len(right) for _, right in parts), len(parts), links.total()
        want.append((doc, *sizes, sum(n for p, n in links.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in links.items()), digest))
    assert sorted(map(tuple, alignment.align_tokens(docs, first, second).collect())) == sorted(want)
    assert sum(row[1] == 0 for row in want) >= 5
    assert alignment.align_tokens(docs.limit(0), first, second).count() == 0


def test_rare_pairs_are_joined_by_shuffle(docs, monkeypatch):
    paths = tokens.default_tokenizer(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    want = sorted(map(tuple, alignment.align_tokens(docs, *paths).collect()))
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 500)
    assert sorted(map(tuple, alignment.align_tokens(docs, *paths).collect())) == want


def _byte_names():
    """The characters by which byte-level vocabularies write the bytes 0 to 255."""
    plain, extra = {*range(33, 127), *range(161, 173), *range(174, 256)}, iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(extra)) for b in range(256)]


def test_tokens_of_mixed_white_space(spark):
    from tokenizers import Tokenizer

    random, tokenizer = np.random.default_rng(1), Tokenizer.from_file(tokens.default_tokenizer())
    mixed = ["".join(random.choice(["a", "bc", "1", " ", " ", "\n", "\t", "\r", " ", "."], 12)) for _ in range(3000)] + ["a\tb\tc\n\n\nd"]
    encode = tokens.PieceEncoder(tokens.default_tokenizer())
    assert [len(ids) // 4 for ids in encode(mixed)] == [len(x.ids) for x in tokenizer.encode_batch(mixed, add_special_tokens=False)]


def vectors():
    """Clusters around random centres: a large tight one, wide ones near the limit, and odd rows."""
    random = np.random.default_rng(2)
    rows = [random.normal(size=16) for _ in range(300)]
    tight = random.normal(size=16)
    rows += [tight + random.normal(size=16) * 0.15 for _ in range(500)]
    for spread in (0.2, 0.3, 0.35):
        for _ in range(20):
            centre = random.normal(size=16)
            rows += [centre + random.normal(size=16) * spread for _ in range(6)]
    rows = [[float(x) for x in row] for row in rows]
    rows += [rows[0]] * 150 + [[x * 1e200 for x in rows[1]], rows[2][:15]]
    return rows + [None, [], [0.0] * 16, [math.nan] * 16, [None, 1.0], [math.inf, 1.0]]


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 256)  # leaves smaller than the largest group
    rows = vectors()
    table = spark.createDataFrame([(7 * n % 100_003, v, "x") for n, v in enumerate(rows)], "vec_id long, embedding array<double>, id string")
    usable = [n for n, v in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    dense = np.array([rows[n] + [0.0] * (16 - len(rows[n])) for n in usable])
    dense /= np.abs(dense).max(1, keepdims=True)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    linked = dense @ dense.T >= 0.9
    want = {7 * n % 100_003: 0 for n in range(len(rows))}
    want |= {7 * n % 100_003: int(linked[i].sum()) - 1 for i, n in enumerate(usable)}
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert got.keys() == want.keys() and all(got[n].n_links <= want[n] for n in want)  # nothing below the limit
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(want.values())
    group = {n: n for n in range(len(usable))}
    while True:
        smaller = {i: min(group[j] for j in np.flatnonzero(linked[i])) for i in group}
        if smaller == group:
            break
        group = smaller
    first = {usable[i]: usable[g] for i, g in group.items()}
    assert sum(got[7 * n % 100_003].component_id == 7 * first.get(n, n) % 100_003 for n in range(len(rows))) >= 0.99 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_embedding_links_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, id string")
    assert embedding_dedup.near_duplicate_vectors(empty).count() == 0
