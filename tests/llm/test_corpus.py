"""Corpus operators against plain Python on small rows made up for the tests."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retail_star.llm import (
    class_model,
    decontamination,
    html_pages,
    jobs,
    line_dedup,
    main_text,
    mixing,
    near_duplicates,
    quality_rules,
    secrets,
    token_counts,
    url_filters,
)

# Extra columns share their names with what operators add or use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, version string, keep string"


def _documents() -> list[tuple]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(300)]
    words = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared = "This line of more than forty characters stands in many texts"
    texts = [None, "", " \n\t ", "one", "one two three", "ONE two three", "x " * 3000, words(5000)]
    for i in range(60):
        texts.append("\n".join([words(40), shared.upper() if i % 2 else f"  {shared}", words(30)][:1 + i % 3]))
    for t in texts[10:20]:
        texts += [t, t + " changed", words(3) + " " + t]
    texts += ["*** ### $$$ " * 30 + words(50) for _ in range(30)]
    rows = [(i, t, "en", [None, "a", "b", "é", "z"][i % 5], len(t or ""), "w", "v", "k") for i, t in enumerate(texts)]
    return rows + [rows[12], (None, texts[12], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_statistics_and_rules(spark, docs, rows, nothing):
    labels = spark.createDataFrame([(r[0], 0 if "***" in (r[1] or "") else 1) for r in rows if r[0] is not None],
                                   "doc_id long, quality int")
    rules = quality_rules.rules_from_labels(docs, labels)
    for r in quality_rules.apply_rules(docs, rules).collect():
        text = r.text or ""
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (not r.base_failed and "***" not in text)
    kept = quality_rules.keep(docs, rules)
    assert kept.columns == docs.columns and {r.n_words for r in kept.collect()} <= {"w", None}
    assert quality_rules.rules_from_labels(nothing, labels.limit(0)) == []


def test_repeated_lines_stay_in_the_largest_document(docs, rows, nothing):
    key = lambda line: line.strip().lower()
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[key(line)].add(doc_id)
    for r in line_dedup.dedup_lines(docs).collect():
        before = next(x[1] for x in rows if x[0] == r.doc_id) or ""
        kept = [x for x in before.split("\n") if r.doc_id is None or len(key(x)) < 40 or len(holders[key(x)]) < 5
                or max(holders[key(x)]) == r.doc_id]
        assert ((r.text or ""), r.n_dropped) == ("\n".join(kept), before.count("\n") + 1 - len(kept))
    assert line_dedup.dedup_lines(nothing).count() == 0


def test_long_texts_of_different_words_repeat_nothing(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_500_000)), lambda i: i.cast("string")), " ")
    found = quality_rules.with_statistics(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))).first()
    assert (found.n_words, found.n_repeat_words) == (1_500_000, 0)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(docs, rows, nothing):
    sets = {r[0]: _shingles(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_texts_link_across_bitmap_widths(spark):
    # made-up words; 120 and 140 shingles have bitmaps of different width, and so have 500 and 580
    texts = {(name, n): " ".join(f"{name}{i}" for i in range(n + 4)) for name, sizes in (("a", (120, 140)), ("b", (500, 580))) for n in sizes}
    sets = {k: near_duplicates.shingles(near_duplicates.lower_words(t)) for k, t in texts.items()}
    pairs = [(near_duplicates._bitmap(sets[a]), near_duplicates._bitmap(sets[b]), len(sets[a]), len(sets[b]))
             for small, large in ((("a", 120), ("a", 140)), (("b", 500), ("b", 580))) for a, b in ((small, large), (large, small))]
    table = spark.createDataFrame(pairs, "a binary, b binary, n_a long, n_b long")
    assert [r[0] for r in table.select(near_duplicates._may_link(80)("a", "b", "n_a", "n_b")).collect()] == [True] * 4


def test_leaks_equal_plain_containment(spark, docs, rows):
    items = [(0, " ".join(rows[7][1].split()[2000:2030])), (1, "never seen in any of these texts at all"), (2, None), (None, "x"), (3, "ONE")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {(d, i) for d, t, *_ in rows for i, q in items if i is not None and _shingles(q)
                and 100 * len(_shingles(q) & _shingles(t)) >= 80 * len(_shingles(q))}
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()} == expected
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    first, again = (sorted(mixing.mix(d).collect(), key=str) for d in (docs, docs.repartition(5)))
    assert first == again
    taken, target, size = Counter(), {}, Counter()
    for r in first:
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.size * r.copies <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(t <= 3 * size[s] + 1e-6 for s, t in target.items())
    assert mixing.mix(nothing).count() == mixing.mixed_documents(nothing).count() == 0
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    planned = Counter()
    for r in first:
        planned[r.doc_id] += r.copies
    assert copies == +planned


def test_a_very_long_document_leaves_no_gap(spark):
    # weights 5 and 2 let the first source take 1.3 times its 10,000 words
    rows = [(0, "w " * 5000, "a"), *((i, "w " * 10, "a") for i in range(1, 501)), (501, "w " * 8200, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        found = mixing.mix(docs, seed).where("source = 'a'").collect()
        assert abs(sum(r.size * r.copies for r in found) - found[0].target) <= 10


def test_url_rules(spark):
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, host string, path string")
    cases = {
        "http://A.example.org/es/1": ("example.org/es/", "block"), "https://example.org/en/12?x": ("example.org/en/1", "block"),
        "http://example.org": (None, "allow"), "http://x.com/de/": ("com/de/", "block"), "http://notexample.org/es/": ("org/", "allow"),
        "no url": (None, "allow"), None: (None, "allow"), "http://example.net/de/#a": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in cases] * 2, "url string, host string")
    found = url_filters.judge(pages, rules).collect()
    assert len(found) == 2 * len(cases) and all((r.rule, r.verdict) == cases[r.url] for r in found)


def test_secrets_in_nested_encodings(spark):
    import base64
    import gzip
    from urllib.parse import quote
    secret = 'token = "abc123def456"'  # made up for the test
    plain = secrets.find_secrets("é " + secret)
    assert plain == [(2, "assign", 23, True)]
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for hidden in (quote(secret), quote(quote(secret)), base64.b64encode(secret.encode()).decode(), packed, quote(packed)):
        found = secrets.find_secrets(f"before {hidden} after")
        assert found and all(7 <= s < e <= 7 + len(hidden) and not p for s, _, e, p in found)
    odd = spark.createDataFrame([(1, None), (None, ""), (1, secret)], "doc_id long, text string")
    assert sorted(len(r.secrets) for r in secrets.secret_spans(odd).collect()) == [0, 0, 1]


def test_every_copy_of_an_encoded_secret_is_found():
    import base64
    import gzip
    secret = b'token = "abc123def456"'  # made up for the test
    for data in (secret, gzip.compress(secret, mtime=0)):
        hidden = base64.b64encode(data).decode()
        found = secrets.find_secrets(f"first {hidden} then {hidden}")
        assert len(found) == 2 and found[0][2] <= 6 + len(hidden) < found[1][0]


def test_layers_are_scanned_whole():
    import base64
    import bz2
    import gzip
    secret = b'token = "abc123def456"'  # made up for the test, as is the odd text around it
    filler = "\u00e9 nothing here\n".encode() * (1 << 20)
    layers = [odd + secret for odd in (b"\xef\xbb\xbf", b"\0", b"\xff\xfe", b"\x1b[0m", "\u00ad\u200b".encode())]
    layers += [pack(b"first member ") + pack(secret) for pack in (gzip.compress, bz2.compress)]
    layers.append(gzip.compress(filler + secret))
    layers += [gzip.compress(b"a" * (secrets.PIECE - 9) + secret), gzip.compress(b"\xff" + secret)]
    for data in layers:
        hidden = base64.b64encode(data).decode()
        found = secrets.find_secrets(f"before {hidden} after")
        assert [(kind, plain) for _, kind, _, plain in found if kind == "assign"] == [("assign", False)]
        assert all(7 <= start < end <= 7 + len(hidden) for start, _, end, _ in found)


def test_wrapped_and_prefixed_base64():
    import base64
    import gzip
    import textwrap
    import zlib
    secret = b'some text before it, token = "abc123def456", and more words after it to fill the lines'  # made up for the test
    for data in (secret, gzip.compress(secret), zlib.compress(secret), gzip.compress(random.Random(1).randbytes(300) + secret)):
        hidden = base64.b64encode(data).decode()
        for shown in ("\n".join(textwrap.wrap(hidden, 76)), "\r\n".join(textwrap.wrap(hidden, 20)), *(p + hidden for p in ("/", "k/", "key", "data/"))):
            found = [(s, e) for s, kind, e, plain in secrets.find_secrets(f"first\n{shown}\nlast") if kind == "assign" and not plain]
            assert found and all(6 <= s < e <= 6 + len(shown) for s, e in found)


def test_secrets_job_counts_and_digests_plain_ones(spark, tmp_path):
    import hashlib
    # credentials made up for the test
    texts = {1: None, 2: "", 3: "token=short password: 'long-enough' AKIA" + "B7" * 8 + " " + "0f" * 12, 4: "é api_key=abcdef%20 " + "a" * 23}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    assert {i: (r.n_assign, r.n_access, r.n_hex) for i, r in found.items()} == {1: (0, 0, 0), 2: (0, 0, 0), 3: (1, 1, 1), 4: (1, 0, 0)}
    for i, spans in {1: "", 3: "assign:12:34,access:36:56,hex:57:81", 4: "assign:2:16"}.items():
        assert found[i].spans == spans and found[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_token_tree_follows_edits():
    count, draw = token_counts.token_counter(token_counts.load_ranks()), random.Random(2)
    for text in ("", "a", "word " * 900, "  spaces   and\n\nlines it's 12345 " * 60):
        tree = token_counts.TokenTree(text, count)
        for _ in range(30):
            start = draw.randint(0, len(text))
            change = token_counts.Edit(start, min(len(text), start + draw.choice((0, 3, 700))), draw.choice(("", " ", "\n", " new", "x")))
            tree.edit(change)
            text = text[:change.start] + change.text + text[change.end:]
            assert (tree.text, tree.tokens) == (text, count(text))


def test_class_model_beats_word_counts_on_held_out_text(spark, nothing):
    draw = random.Random(4)
    kinds = [["".join(draw.choices(letters, k=5)) for _ in range(80)] for letters in ("abcde", "vwxyz")]
    made = [(i, " ".join(draw.choice(kinds[k % 2]) for k in range(60))) for i in range(400)]
    found = class_model.score(spark.createDataFrame([*made, (400, None)], "doc_id long, text string")).collect()
    unseen = [r for r in found if r.held_out]
    assert len(found) == 401 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert class_model.score(nothing).count() == 0


@pytest.mark.parametrize("frequent", [50000, 40, 0])
def test_word_frequencies_equal_plain_python(spark, docs, rows, monkeypatch, frequent):
    monkeypatch.setattr(class_model, "KNOWN_WORDS", frequent)
    split = lambda text: [*(text or "").encode().lower().split(), None]
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for r in rows if not held_out(r[0]) for w in split(r[1]))
    total = sum(counts.values())
    expected = Counter()
    for i, text, *_ in rows:
        found = [counts[w] for w in split(text)]
        base = sum(math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in found)
        expected[i, held_out(i), len(found), sum(c > 0 for c in found), total, round(base, 4)] += 1
    scored = class_model.score(docs).collect()
    assert Counter((*r[:5], round(r.base_score, 4)) for r in scored) == expected
    assert all(r.score < 0 and r.perplexity > 1 for r in scored)


def test_rarer_words_choose_the_class_of_their_neighbours(spark):
    # two kinds of sentences; each rare word stands where only the words of its kind stand
    training = spark.createDataFrame([(np.array([1, 3, 1, 2, 3, 2, 0], np.uint16).tobytes(), [7, 8])] * 3, "units binary, rare array<long>")
    classes = np.array([0, 1, 2, class_model.CLASSES])
    moves = np.zeros((class_model.CLASSES, class_model.CLASSES))
    moves[1, 4] = moves[4, 1] = moves[2, 5] = moves[5, 2] = 50
    chosen = class_model._choose(training, classes, moves).collect()
    assert {(r.hash, r["class"], r.c) for r in chosen} == {(7, 4, 3), (8, 5, 3)}


def test_main_text_of_unseen_layouts():
    model = main_text.train(html_pages.labelled_pages())
    blocks = [main_text.leaf_blocks(p) for p in html_pages.labelled_pages(200, seed=11)]
    right = [keep == b.main for page in blocks for keep, b in zip(model.decode(page), page, strict=True)]
    assert sum(right) / len(right) > 0.98
    assert main_text.main_text(None, model) == main_text.main_text("", model) == ""


def test_links_bare_pages_and_stray_quotes():
    model = main_text.train(html_pages.labelled_pages())
    words = "Some words that make a sentence of their own."
    article = f"<nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>Title</h1><p>{words * 3}</p><p><a href='/x'>A linked line</a></p><p>{words * 2}</p></article>"
    assert main_text.main_text(article, model).split("\n\n") == ["Title", words * 3, "A linked line", words * 2]
    for page in (words, f"<p>{words}</p>", f"<html><body><p>{words}</p></body></html>"):
        assert main_text.main_text(page, model) == words
    assert [b.text for b in main_text.leaf_blocks("""<p class="a"">one</p><p title='x>y'>two</p><p>3 <4 & a<b</p>""")] == ["one", "two", "3 <4 & a<b"]


def test_broken_pages_take_no_longer():
    import time
    for part in ("<a href=\"x' ", "<p '", "<a =\"", "<b", "<!x"):
        start = time.perf_counter()
        main_text.leaf_blocks(part * 60_000)
        assert time.perf_counter() - start < 10


def test_unclosed_and_empty_elements_hide_no_text():
    text = lambda page: [b.text for b in main_text.leaf_blocks(page)]
    for tag in ("<svg/>", '<svg class="i" />', "<math/>", "<object>", "<select>", "<textarea>", "<iframe>"):
        assert text(f"<p>one {tag}two</p><p>three</p>") == ["one two", "three"]
    assert text("<p>one <select>two</p><p><select><option>x</select>three</p>") == ["one two", "three"]
    assert text("<p>one <svg><svg/><svg>x</svg>y</svg>two</p><script>x") == ["one two"]
    assert text("<p>where <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds, <object data=x>as drawn</object></p>") == ["where a=2 holds, as drawn"]


def test_pipeline_keeps_document_columns(spark, docs, tmp_path):
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
    result = corpus_pipeline.run(spark, root)
    assert result.count() > 0


def test_verdicts_reach_rows_with_repeated_or_missing_ids(spark, tmp_path):
    text, item = "one two three four five six seven", "a b c d e f"
    rows = [(2, text), (1, text), (1, text), (None, text), (3, "other"), (3, f"{item} g"), (None, item), (None, "rest"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = lambda stage: sorted((tuple(r) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)
    once = [(1, text), *rows[4:]]
    assert left(corpus_pipeline.drop_near_duplicates) == sorted(once, key=str)
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted([r for r in rows if item not in (r[1] or "")], key=str)
