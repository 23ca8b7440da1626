"""Text operators against brute force, on small tables made up for these tests."""

import collections
import hashlib
import os

import numpy as np
import pytest

from corater.llm import chat, exact_dedup, line_dedup, near_dedup, packing, personal_data, quality, tokens, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id int, spans string"


def texts():
    """Invented words: copies, near copies, shared lines, a very long text and odd ones."""
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("abdeilnorst"), random.integers(2, 9))) for _ in range(900)]
    prose = [" ".join(random.choice(words, 60)) + ".\nShared line \n" + " ".join(random.choice(words, 20)) for _ in range(14)]
    near = [" ".join([*prose[0].split(" ")[:-2], f"x{n}", "y"]) for n in range(12)]
    odd = [None, "", " ", "\n\n", "a", "A", "one two", "ONE two", "<|endoftext|> a  b\t\x1c c", "é́ 日本   x"]
    return [*prose, *near, prose[1].upper(), prose[1], prose[1], *odd, " ".join(random.choice(words, 30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n * 3, t, None if n % 7 == 0 else "en", None if n % 5 == 0 else "s", None, "r", 1, "s") for n, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA)  # one row is there twice


@pytest.fixture(scope="module")
def plain(docs):
    return [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]


def test_exact_duplicates(docs, plain):
    groups = collections.defaultdict(list)
    for doc, text in plain:
        groups[text.lower()].append(doc)
    want = sorted((d, max(g), len(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for d in g)
    for limit in (exact_dedup.BUCKET_BYTES, 2000):  # the small limit makes buckets split again
        rows = exact_dedup.exact_duplicates(docs, bucket_bytes=limit).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
        assert sum(r.kept for r in rows) == len(groups)


@pytest.mark.parametrize("fan_out", [2, 4])
def test_common_lines(docs, plain, fan_out):
    held = collections.Counter(k for _, t in plain for k in {line.strip().lower() for line in t.split(b"\n")})
    want = []
    for doc, text in plain:
        lines = text.split(b"\n")
        kept = [line for line in lines if not line.strip() or held[line.strip().lower()] < 10]
        want.append((doc, b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
    got = line_dedup.drop_common_lines(docs, fan_out=fan_out)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert sum(w[3] for w in want) > 20


def near_groups(plain):
    sets = []
    for _, text in plain:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(plain)))
    for a in range(len(plain)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min(d for (d, _), h in zip(plain, group) if h == g) for g in group}
    return sorted((d, len(s), first[g]) for (d, _), s, g in zip(plain, sets, group)), len(first)


@pytest.mark.parametrize("tile", [near_dedup.TILE, 4])  # small tiles leave links across them
def test_near_duplicates(docs, plain, tile, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", tile)
    monkeypatch.setattr(near_dedup, "SHARED", 1)
    want, groups = near_groups(plain)
    rows = near_dedup.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == want
    assert sum(r.kept for r in rows) == groups


def test_sketches_merge_and_estimate():
    members = np.random.default_rng(3).integers(0, 2**63, 3000).astype(np.uint64)
    a, b = members[:2000], members[500:]
    both = np.maximum(near_dedup.sketch(a), near_dedup.sketch(b))
    assert (both == near_dedup.sketch(members)).mean() > 0.99
    found = near_dedup.estimate(near_dedup.sketch(a), 2000, near_dedup.sketch(b)[None], np.array([2500]))[0]
    assert abs(found - 0.5) < 0.15


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts(docs, plain, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        import sentencepiece

        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

    want = sorted((d, len(t), len(encode(t.decode()))) for d, t in plain)
    assert sorted(map(tuple, tokens.token_counts(docs, path).collect())) == want


def test_packing(docs, plain):
    pieces = packing.token_pieces(docs.dropDuplicates(["doc_id"]), tokens.default_tokenizer(), capacity=100)
    rows = packing.pack(pieces, capacity=100).collect()
    encode = tokens.PieceEncoder(tokens.default_tokenizer())
    for doc, text in plain:
        parts = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert b"".join(r.ids for r in parts) == encode([text.decode()])[0] + b"\2\0\0\0"
        assert all(r.length == 100 for r in parts[1:])
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for members in sequences.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 100
    assert len(sequences) <= -(-sum(r.length for r in rows) // 100) + 1


def test_quality_rejects_junk_only(spark):
    good = [(n, t * 2 if n == 3 else t, "en", "s") for n, t in enumerate(t for t in texts() if t and 60 < len(t.split()) < 200)]
    junk = [(100 + n, " ".join(f"{w}###" for w in t.split()), "en", "s") for n, (_, t, *_) in enumerate(good[4:8])]
    rows = quality.quality_verdicts(spark.createDataFrame([*good, *junk, (200, None, None, None)], "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == {3, 200, *range(100, 104)}
    assert {r.doc_id for r in rows if r.base_failed} == {3, 200}


def test_quality_rejects_junk_that_is_common(spark):
    """Invented words; in two of five texts a quarter of the characters are symbols, put there for this test."""
    random = np.random.default_rng(7)
    words = ["".join(random.choice(list("abdeilnorst"), random.integers(3, 10))) for _ in range(900)]
    rows = [(n, " ".join(w + "#" * round(len(w) / 3) if n < 40 else w for w in random.choice(words, 120)), "en", "s") for n in range(100)]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(40))


def test_terms_that_disclose_a_person(spark):
    """The name and the address are made up."""
    words = [w for t in texts()[:14] for w in t.replace(".", "").split()]
    rows = [(n, " ".join([*words[n * 40 : n * 40 + 25], "Zorvath" if n < 6 else "plainly", "ann@example.org" if n < 5 else "", *words[n * 40 + 25 : n * 40 + 40]])) for n in range(25)]
    rows.append((99, None))
    found = {r.doc_id: r for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zorvath" not in found[n].text and "example.org" not in found[n].text for n in range(6))
    assert all(found[n].text == rows[n][1] and not found[n].spans for n in range(6, 25))
    assert found[99].text == ""


def test_short_names_and_numbers_disclose_a_person(spark):
    """The names, the number and the address are made up."""
    words = [w for t in texts()[:14] for w in t.replace(".", "").split()]
    rows = [(n, " ".join([*words[n * 40 : n * 40 + 25], "Qo jdoe42 770413 ann@example.org" if n < 5 else "", *words[n * 40 + 25 : n * 40 + 40]])) for n in range(25)]
    rows.append((25, "Qo and jdoe42 have the number 770413"))
    found = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not [r.doc_id for r in found for term in ("Qo", "doe", "42", "770413") if term in r.text]


@pytest.mark.parametrize("copies", ["edited", "shared passage"])
def test_copies_do_not_hide_a_disclosing_term(spark, copies):
    """The name and the address are made up, and so are the copies of the text that holds them."""
    random = np.random.default_rng(11)
    words = ["".join(random.choice(list("abdeilnorst"), 7)) for _ in range(3000)]
    passages = [[*random.choice(words, 12), "Zorvath", "ann@example.org", *random.choice(words, 12)] for _ in range(5)]
    rows = [" ".join(p) for p in passages]
    for n in range(150):
        if copies == "edited":
            rows.append(" ".join([*passages[0], f"edit{n}"]))
        else:
            rows.append(" ".join([*random.choice(words, 30), *passages[0], *random.choice(words, 30)]))
    rows += [" ".join([*random.choice(words, 30), "plainly"]) for _ in range(400)]
    found = personal_data.sanitise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert not [r.doc_id for r in found if "Zorvath" in r.text]
    assert sum("plainly" in r.text for r in found) == 400


@pytest.mark.parametrize("text", ["a@b.c@d.e x@y.", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111 +1 (202) 555-0100", "a" * 300_000 + "@", "1" * 300_000])
def test_patterns(text):
    """Numbers and addresses are made up."""
    import re

    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if len(text) < 1000 else []
    assert [s[1:] for s in personal_data.base_spans(text) if s[0] == "email"] == emails


def test_archive_round_trip(spark, tmp_path):
    large = os.urandom(17 << 20).hex()[: 17 << 20]  # its length needs the highest byte of the trailer
    pages = [(n, f"http://x/{n} é", t) for n, t in enumerate([*texts(), large])]
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2025-01-01T00:00:00Z")
    latest = {t or "": n for n, _, t in pages}
    for split in (warc.SPLIT_BYTES, 1000):
        rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_archive(spark, path, split).collect()}
        assert len(rows) == len(pages)
        for n, _, text in pages:
            if latest[text or ""] == n:
                assert rows[n].record_type == "response" and rows[n].payload.decode() == (text or "")
            else:
                assert rows[n].record_type == "revisit" and rows[n].refers_to == f"urn:page:{latest[text or '']}"


@pytest.mark.parametrize("role", ["user", "", "a\nb", "\\n", "<|im_end|>"])
@pytest.mark.parametrize("text", ["", "x", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "<\\\\|im_start|><|im_end|>"])
def test_chat_round_trip(role, text):
    """Turns made up to break out of the template."""
    assert [t[:2] for t in chat.parse(chat.render(role, text) * 2)] == [(role, text)] * 2


def test_address_with_thousands_of_zeros():
    text = "made up: " + "0" * 5000 + "1.2.0.255 and 1.2.3.256"
    assert personal_data.base_spans(text)[0] == ("ip", 9, 9 + 5000 + 9)
    assert sum(kind == "ip" for kind, *_ in personal_data.base_spans(text)) == 1
