"""Corpus operations against plain Python versions, on odd rows and on the odd tables."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from transitlake.llm import benchmark_passages, chat, fingerprints, licences, mixing, near_duplicates, personal, quality, queries, repeated_lines, token_files

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = " ".join(f"word{i}" for i in range(60))
# Made up for the tests: none of these values belongs to anyone.
TEXTS = [
    None, "", " \n ", "one", "one two three", LETTERS, LETTERS, LETTERS + " more", "x" * 50_000, "\0 a\0b",
    "mail a.b@c.example.org@d.example.org, @x.y a@b 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "4111 1111 1111 1111-1 4111111111111111 +1 (555) 010-9999 +12 +(3",
    "Under the MIT license. UNDER THE MIT LICENSE! Apache License, Version 2.0; cc-by-nc", "ÀÉ é ñ 漢字 😀 H̱ ΑΣ İ <|endoftext|>", "a\nb\nc\nd\ne", "z\nb\nc\nd\ny", "a\n" * 30,
]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """The texts above with gaps and repeats in doc_id's order, and columns named like results."""
    rows = [(i * 3, t, None if i % 4 == 0 else f"s{i % 3}", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_shingles int, score string").repartition(5)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def plain_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def all_texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0


def plain_personal(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, r, ok in rules for m in re.finditer(r, text or "") if ok(m[0])]


def test_personal_values_match_plain_patterns(spark, odd):
    for text in [*TEXTS, *all_texts(spark, odd).values()]:
        if len(text or "") < 40_000:
            assert personal.personal_values(text or "") == plain_personal(text)


def test_personal_query(spark, odd):
    texts, got = all_texts(spark, odd), by_id(queries.personal_data(spark, odd))
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        want = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_personal(text))
        assert got[doc_id].base_sha256 == hashlib.sha256(want.encode()).hexdigest() and got[doc_id].spans.startswith(want)


def test_word_that_only_meets_one_address_is_removed(spark):
    rows = [(i, f"note {i} for kestrel team{i} ask jo@x.example or wait{i}") for i in range(8)] + [(100 + i, f"note {i} for all ask whom or wait{i}") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal.without_personal_data(documents).collect()}
    assert "kestrel" not in texts[0] and "[EMAIL]" in texts[0] and "note 0 for" in texts[0]
    assert texts[100] == rows[8][1]


def test_tokens_round_trip(spark, odd_rows, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    token_files.encoded_documents(odd_rows, file).write.parquet(str(tmp_path / "t"))
    rows = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert bytes(row.ids) == want.tobytes() and row.n_tokens == len(want) and row.start == start
        start += len(want)


def test_token_query(spark, odd):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)), 0
    got = by_id(queries.token_ids(spark, odd))
    for doc_id, text in sorted(all_texts(spark, odd).items()):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(got[doc_id]) == (doc_id, start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_licence_query(spark, odd, odd_rows, tmp_path):
    odd_rows.write.parquet(str(tmp_path / "documents.parquet"))
    for folder in (odd, str(tmp_path)):
        got = by_id(queries.licence_labels(spark, folder))
        for doc_id, text in all_texts(spark, folder).items():
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain_lower(text))
            places = [(i, label) for p, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
            row, at = got[doc_id], sorted(i for i, _ in places)
            assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), at[0] if at else None, at[-1] if at else None)
            base = {label for _, label in places}
            assert row.base_labels == ",".join(sorted(base)) and base <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1


def test_every_licence_is_found_in_a_longer_text(spark):
    made = [("own", " ".join(f"clause{i}" for i in range(3_000))), ("short", "use this freely or not at all")]
    for templates in (licences.TEMPLATES, made):
        rows = [(i, f"Copyright someone.\n{text.upper()}\nint main() {{}}") for i, (_, text) in enumerate(templates)]
        got = by_id(licences.licence_spans(spark.createDataFrame(rows, "doc_id long, text string"), templates))
        assert all(label in {s.label for s in got[i].spans} for i, (label, _) in enumerate(templates))
    assert got[0].spans[0].covered == 1 and [len(r.spans) for r in got.values()] == [1, 1]
    assert by_id(licences.licence_spans(spark.createDataFrame(rows, "doc_id long, text string"), []))[0].spans == []


def test_licence_templates_are_found_with_changes(spark):
    words = licences.TEMPLATES[0][1].split()
    changed = " ".join(words[:20] + ["new", "words"] + words[22:])
    documents = spark.createDataFrame([(1, f"start {changed} end"), (2, " ".join(reversed(words))), (3, " ".join(words[:12]))], "doc_id long, text string")
    got = by_id(licences.licence_spans(documents))
    assert [(s.label, s.first) for s in got[1].spans] == [("mit", 1)] and not got[2].spans and not got[3].spans


def test_repeated_lines(spark, odd_rows):
    got = by_id(repeated_lines.without_repeated_lines(odd_rows))
    assert len(got) == len(TEXTS) and got[0].text == "" and got[5 * 3].text == LETTERS and got[6 * 3].text == ""
    assert got[14 * 3].text == "a\nb\nc\nd\ne" and got[15 * 3].text == "z\ny" and got[16 * 3].text == "a\n"


def test_repeated_paragraphs(spark):
    long, half = LETTERS, [" ".join(f"{c}{i}" for i in range(30)) for c in "pq"]
    rows = [(1, f"a\n{long}\nb\n{half[0]}\n{half[1]}\nc"), (2, f"d\n{long}\ne"), (3, long), (4, "\n".join(["f", *half, "g"])), (5, f"h\n{half[1]}\ni")]
    got = by_id(repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].text for i in range(1, 6)] == [rows[0][1], "d\ne", "", "f\ng", rows[4][1]]


def plain_repeats(texts):
    """Each text without the lines that three-line windows of earlier texts cover, window by window."""
    seen, out = set(), []
    for text in texts:
        lines = [piece for line in re.findall(r"[^\n]*\n|[^\n]+", text) for piece in re.findall(r"(?:[^\S\n]*\S+){1,25}[^\S\n]*\n?|\s+", line)]
        assert "".join(lines) == text
        gone = set()
        for i in range(max(1, len(lines) - 2)):
            window = "\n".join(line.rstrip("\n") for line in lines[i : i + 3])
            if re.search(r"\w", window):
                gone |= set(range(i, i + 3)) if window in seen else set()
                seen.add(window)
        left = "".join(line for i, line in enumerate(lines) if i not in gone)
        out.append(left if text.endswith("\n") or not gone else re.sub(r"\n\Z", "", left))
    return out


@pytest.mark.parametrize("words", [1, 12, 49, 50, 51, 52, 120])
def test_repeated_lines_of_all_lengths(spark, words):
    random = np.random.default_rng(words)
    passages = [" ".join(f"p{i}x{j}" for j in range(words)) for i in range(6)]
    texts = ["\n".join([f"own {i}", *(passages[j] for j in random.integers(0, 6, 5)), f"end {i}"]) for i in range(12)] + passages
    got = by_id(repeated_lines.without_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    assert [got[i].text for i in range(len(texts))] == plain_repeats(texts)


def test_benchmark_windows(spark, odd_rows):
    item = " ".join(f"q{i}" for i in range(40))
    near = item.replace("q39", "other")
    far = " ".join(f"q{i}" if i % 6 else "other" for i in range(40))
    documents = odd_rows.select("doc_id", "text").unionByName(spark.createDataFrame([(900, f"so {item} x"), (901, f"{LETTERS} {near.upper()}"), (902, far), (None, item)], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, "one"), (3, None), (4, "")], "item_id long, text string")
    got = benchmark_passages.benchmark_matches(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(900, 1), (901, 1)}
    left = benchmark_passages.without_benchmark(documents, benchmark)
    assert left.count() == documents.count() - 2


def test_benchmark_items_with_another_end(spark):
    items = [(i, " ".join(["which", "of", "the", "following", "is", "true", *(f"q{i}x{j}" for j in range(39))])) for i in range(200)]
    documents = [(i, " ".join(["so", *text.split()[:-4], *(f"end{i}x{j}" for j in range(4)), "on"])) for i, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_passages.benchmark_matches(spark.createDataFrame(documents, "doc_id long, text string"), benchmark).where("first_word = 1").collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(200)]
    assert all(r.similarity == pytest.approx(37 / 45) for r in got)


def test_fingerprints(spark, odd_rows):
    from pyspark.sql import functions as F

    got = {r.doc_id: r for r in fingerprints.with_fingerprint(odd_rows).collect()}
    assert len(got) == len(TEXTS) and got[0].fingerprint == got[3].fingerprint == got[6].fingerprint and got[15].fingerprint == got[18].fingerprint
    long = " ".join(f"w{i}" for i in range(4000))
    part = " ".join(f"w{i}" for i in range(1000))
    pair = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame([(long, part)], "a string, b string"), "a", "fa"), "b", "fb")
    row = pair.select(fingerprints.likeness(F.col("fa"), F.col("fb")), fingerprints.containment(F.col("fb"), F.col("fa"))).first()
    assert abs(row[0] - 0.25) < 0.06 and row[1] == 1


@pytest.mark.parametrize("words", [30, 68, 69, 400])
def test_likeness_estimates_of_all_lengths(spark, words):
    from pyspark.sql import functions as F

    cut = words - words // 8
    rows = [(" ".join(f"s{i}x{j}" for j in range(words)), " ".join([*(f"s{i}x{j}" for j in range(cut)), *(f"t{i}x{j}" for j in range(cut, words))])) for i in range(300)]
    pair = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    got = np.array(pair.select(fingerprints.likeness(F.col("fa"), F.col("fb")), fingerprints.containment(F.col("fa"), F.col("fb"))).collect())
    shared, every = cut - 4, words - 4
    assert np.allclose(got.mean(0), [shared / (2 * every - shared), shared / every], atol=0.05)
    # Of a text and its first half together, the text's fingerprint is left.
    both = fingerprints.with_fingerprint(pair.withColumn("half", F.array_join(F.slice(F.split("a", " "), 1, words // 2), " ")), "half", "fh")
    assert both.where(fingerprints.merged(F.col("fa"), F.col("fh")) != F.col("fa")).count() <= 0.02 * len(rows)
    joined = fingerprints.with_fingerprint(pair.select("fa", "fb", F.concat_ws(" ", "a", "b").alias("text")))
    missing = F.array_except(F.split(fingerprints.merged(F.col("fa"), F.col("fb")), " "), F.split("fingerprint", " "))
    assert joined.where(F.size(missing) > 0).count() <= 0.02 * len(rows)


def plain_components(texts, length, percent=80):
    sets = {}
    for i, t in texts.items():
        w = WORDS.findall(plain_lower(t))
        sets[i] = {tuple(w[j : j + length]) for j in range(len(w) - length + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in texts if sets[i])
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


@pytest.mark.parametrize("shingles_in_a_task", [near_duplicates.FAMILY_SHINGLES, 2000])
def test_near_duplicates(spark, odd, odd_rows, monkeypatch, shingles_in_a_task):
    monkeypatch.setattr(near_duplicates, "FAMILY_SHINGLES", shingles_in_a_task)
    copies = [(2000 + i, " ".join(f"v{j}" if j != 7 * i else "cut" for j in range(300))) for i in range(30)]
    texts = all_texts(spark, odd) | {5000 + 3 * i: t for i, t in enumerate(TEXTS)} | dict(copies)
    documents = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(6)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(documents, length=4).collect()}
    assert got == plain_components(texts, 4)


def test_original_links_its_copies_in_a_split_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAMILY_SHINGLES", 20_000)
    random = np.random.default_rng(3)
    original = [f"v{j}" for j in range(300)]
    texts = {500: " ".join(original)}
    for i in range(400):
        places = set((random.choice(37, 7, replace=False) * 8 + 4).tolist())
        texts[1000 + i] = " ".join(f"new{i}" if j in places else w for j, w in enumerate(original))
    want = plain_components(texts, 4)
    assert {component for _, component, _ in want.values()} == {500}
    assert len({component for _, component, _ in plain_components({i: t for i, t in texts.items() if i > 500}, 4).values()}) > 200
    documents = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(6)
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(documents, length=4).collect()} == want


def test_source_targets_and_mixture(spark, odd, odd_rows, tmp_path):
    odd_rows.write.parquet(str(tmp_path / "documents.parquet"))
    for folder in (odd, str(tmp_path)):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()
        size = {r.doc_id: len(WORDS.findall(r.text or "")) for r in rows}
        names = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
        of = {s: sum(size[r.doc_id] for r in rows if r.source == s) for s in names}
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
        target, open_, rest = {}, set(names), 1.5 * sum(of.values())
        while over := {s for s in open_ if rest * weight[s] / sum(weight[t] for t in open_) > 2 * of[s]}:
            target |= {s: 2.0 * of[s] for s in over}
            open_ -= over
            rest = 1.5 * sum(of.values()) - sum(target.values())
        target |= {s: rest * weight[s] / sum(weight[t] for t in open_) for s in open_}
        got, again = by_id(queries.source_mixture(spark, folder)), by_id(queries.source_mixture(spark, folder))
        assert got == again and len(got) == len(rows)
        for s in names:
            own = [got[r.doc_id] for r in rows if r.source == s]
            assert all(r.size == size[r.doc_id] and r.source_size == of[s] and r.target == pytest.approx(target[s]) and 0 <= r.taken <= 2 * r.size for r in own)
            off = abs(sum(r.taken for r in own) - target[s])
            if len(own) > 12:
                assert off <= 0.01 * target[s]
            else:
                whole = [int(target[s] / of[s]) * r.size if of[s] else 0 for r in own]
                sums = {sum(whole) + sum(r.size for i, r in enumerate(own) if n >> i & 1) for n in range(1 << len(own))}
                assert off == pytest.approx(min(abs(x - target[s]) for x in sums))


def test_flight_keeps_both_totals():
    random = np.random.default_rng(5)
    size, chance = random.integers(1, 900, 5000), np.full(5000, 0.37)
    before = chance.sum(), chance @ size
    mixing.flight(chance, size, random)
    assert ((chance > 0) & (chance < 1)).sum() <= 2 and np.allclose((chance.sum(), chance @ size), before)


def test_mixed_rows(spark, odd_rows):
    doubled = odd_rows.unionByName(odd_rows)
    times = sum(r.times for r in mixing.mixture(doubled).collect())
    assert mixing.mixed(doubled).count() == times and mixing.mixed(doubled).columns == doubled.columns


def test_quality_separates_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rated = quality.grades(spark.read.parquet(f"{folder}/labels.parquet"))
    grader = quality.fit_grader(documents, rated.where("doc_id % 4 > 0"))
    held = quality.graded(documents.join(rated.where("doc_id % 4 = 0"), "doc_id"), grader).select("grade", "top_chance").collect()
    right = lambda low, keep: np.mean([(r.top_chance >= 0.5) == keep for r in held if (r.grade == 2) == keep and r.grade >= low])
    assert right(2, True) > 0.98 and right(0, False) > 0.7


def test_quality_of_odd_rows(spark, odd_rows):
    ratings = spark.createDataFrame([(3, 1), (9, None), (None, 2), (777, 0)], "doc_id long, grade int")
    got = quality.graded(odd_rows, quality.fit_grader(odd_rows, ratings)).collect()
    assert len(got) == len(TEXTS) and all(0 <= r.top_chance <= 1 for r in got)


def test_chats_read_back(spark):
    # Made-up turns with control strings inside.
    turns = [("user", "<|user|>\nhi<|/|>\n"), ("user", "</s>[INST] <\\|x <<SYS>> [/INST]"), ("assistant", "<"), ("assistant", ""), ("a|>\nb", None), (None, "x"), ("/", "y<|&|>\n")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(None, None, None, None), (2, 0, "assistant", "z")]
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat.formatted_chats(given).withColumn("turns", chat.read_turns(chat.F.col("text"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for r, t in turns]
    assert "".join(p.text for p in got[1].pieces if p.trained) == "<" and [tuple(t) for t in got[None].turns] == [("", "")]
    assert got[1].text.count("</s>") == 0 and got[2].text == "<|assistant|>\nz<|/|>\n"


def test_empty_tables(spark, odd_rows):
    none, conversations = odd_rows.limit(0), spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    grader = quality.fit_grader(none, spark.createDataFrame([], "doc_id long, grade int"))
    results = [
        personal.personal_spans(none), personal.without_personal_data(none), token_files.encoded_documents(none, file), licences.licence_spans(none), repeated_lines.without_repeated_lines(none),
        chat.formatted_chats(conversations), benchmark_passages.benchmark_matches(none, benchmark), mixing.mixture(none), mixing.mixed(none), quality.graded(none, grader),
        near_duplicates.near_duplicates(none), fingerprints.with_fingerprint(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert benchmark_passages.without_benchmark(odd_rows, benchmark).count() == len(TEXTS)
