"""Rules, mixing, packing, fingerprints, licences, pages and the classifier."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidecast.llm import packing
from tidecast.llm.fingerprints import as_string, containment, fingerprint, likeness, merged
from tidecast.llm.licenses import evaluate, license_scan
from tidecast.llm.main_text import main_text, page_texts
from tidecast.llm.mixing import mix_plan, mixed
from tidecast.llm.quality_classifier import quality_scores
from tidecast.llm.quality_rules import passing, rule_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _tokenizer_path() -> str:
    import os
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_rules_match_brute_force(docs, rows):
    found = {r.doc_id: r for r in rule_verdicts(docs).collect()}
    for doc_id, text, *_ in rows:
        r, expected = found[doc_id], _measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)
    kept = passing(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if r.kept}


def test_clean_documents_of_a_bad_host_stay(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(i, "bad " * 80 if i % 10 else clean, "spam") for i in range(100)]
                                 + [(1000 + i, clean, f"h{i}") for i in range(20)], "doc_id long, text string, source string")
    assert {r.doc_id for r in passing(docs).collect()} == {*range(0, 100, 10), *range(1000, 1020)}


def test_symbols_are_forgiven_on_clean_hosts_only(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    marked = clean + " #" * 80  # made up: fails the symbol rule only
    failures = {"a third": 100, "clean": 3, "cleaner": 2}
    docs = [(1000 * h + i, marked if i < n else clean, host)
            for h, (host, n) in enumerate(failures.items()) for i in range(300)]
    schema = "doc_id long, text string, source string"
    assert passing(spark.createDataFrame(docs, schema)).groupBy("source").count().rdd.collectAsMap() == {
        "a third": 200, "clean": 300, "cleaner": 300}
    alone = spark.createDataFrame(docs[:300], schema)
    assert passing(alone).count() == 200
    alike = alone.withColumn("source", F.concat(F.lit("h"), F.pmod("doc_id", F.lit(7)).cast("string")))
    assert passing(alike).count() == 200


def test_mix_meets_its_targets(docs, rows):
    plan = mix_plan(docs).collect()
    total = sum(r.size for r in plan)
    by_source = defaultdict(list)
    source = {r[0]: r[3] for r in rows}
    for r in plan:
        assert r.taken <= 3 * r.size
        by_source[source[r.doc_id]].append(r)
    assert sum(v[0].target for v in by_source.values()) == pytest.approx(total)
    for group in by_source.values():
        assert group[0].source_size == sum(r.size for r in group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 2 * max(r.size for r in group)
    assert sorted(map(tuple, mix_plan(docs.repartition(3)).collect())) == sorted(map(tuple, plan))
    assert Counter(r.doc_id for r in mixed(docs).collect()) == Counter({r.doc_id: r.copies for r in plan if r.copies})


def test_small_sources_come_near_their_targets(spark):
    draw = np.random.default_rng(5)
    sizes = {(s, i): int(n) for s in range(20) for i, n in enumerate(draw.integers(20, 400, 50))}
    docs = spark.createDataFrame([(100 * s + i, "w " * n, f"s{s:02}") for (s, i), n in sizes.items()],
                                 "doc_id long, text string, source string")
    plan = mix_plan(docs).collect()
    total, weights = sum(sizes.values()), [(5, 2, 1)[s % 3] for s in range(20)]
    own = [sum(n for (s, _), n in sizes.items() if s == k) for k in range(20)]
    targets, capped = [0.0] * 20, set()
    while True:
        left = total - sum(3 * own[k] for k in capped)
        level = left / sum(weights[k] for k in range(20) if k not in capped)
        targets = [3 * own[k] if k in capped else level * weights[k] for k in range(20)]
        above = {k for k in range(20) if targets[k] > 3 * own[k]}
        if not above:
            break
        capped |= above
    for k in range(20):
        group = [r for r in plan if r.doc_id // 100 == k]
        assert group[0].target == pytest.approx(targets[k])
        assert sum(r.taken for r in group) == pytest.approx(targets[k], rel=0.05)


def test_pieces_hold_the_tokenizers_ids(docs, rows):
    path = _tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    found = packing.packed(docs, path).toPandas()
    for doc_id, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        pieces = found[found.doc_id == doc_id].sort_values("piece")
        assert list(pieces.start) == list(range(0, len(ids), 4096))
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 4096
    assert found.sequence_id.nunique() == -(-found.length.sum() // 4096)


def test_words_with_marks_have_the_tokenizers_ids():
    path = _tokenizer_path()
    with open(path, encoding="utf-8") as file:
        ids = packing.WordIds(file.read())
    tokenizer = Tokenizer.from_file(path)
    for word in ("It's", "IT'S.", "end...", "a,b", "x'll!", "É.", "9.", "***", "ok***", "<|endoftext|>.", "don't,'s", "ß!?"):
        assert ids.of([word.encode()]) == np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), word


def test_words_encoded_together_have_the_tokenizers_ids():
    path = _tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    for text in ("plain words and CAFÉ café 漢字 ǅ ʰa ª", "abc \u0130stanbul def", "\u0130\u0130. \u0958. \u0915 \u0958, x",
                 "e\u0301. 한글! a1b x<|endoftext|> 're"):
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert packing.WordIds(definition).of(text.encode().split()) == expected, text


def test_local_search_empties_a_bin():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    worse = np.array([0, 1, 2, 1, 2, 0, 3])
    bins = packing.local_search(lengths, worse, 10)
    assert len(set(bins)) == 3 and np.bincount(bins, weights=lengths).max() <= 10


def _marks(text: str | None) -> list[int]:
    """The fingerprint by its definition: word hashes chained by their seeds, the lower half kept."""
    words, found = WORD.findall(text or ""), set()
    for width in (3, 5) if words else ():
        for i in range(max(1, len(words) - width + 1)):
            code = 42
            for word in words[i:i + width]:
                code = xxhash.xxh64_intdigest(word.encode(), code)
            code >>= 33
            if len(words) < width or code < 2 ** 30:
                found.add(code % 2 ** 30)
    return sorted(found)


def test_fingerprints_match_brute_force(docs, rows):
    found = {r.doc_id: r for r in docs.select("doc_id", fingerprint(F.col("text")).alias("marks"),
                                              as_string(fingerprint(F.col("text"))).alias("digits")).collect()}
    for doc_id, text, *_ in rows:
        assert list(found[doc_id].marks) == _marks(text)
        assert found[doc_id].digits == "".join(f"{m:08x}" for m in _marks(text))


def test_fingerprints_measure_containment(spark):
    words = [f"w{i}" for i in range(6000)]
    texts = spark.createDataFrame([(" ".join(words), " ".join(words[:1500]), " ".join(words[1500:]), None)],
                                  "a string, b string, c string, d string")
    a, b, c, d = (fingerprint(F.col(x)) for x in "abcd")
    r = texts.select(containment(b, a).alias("part"), containment(a, b).alias("rest"), likeness(a, a).alias("same"),
                     containment(merged(b, c), a).alias("merged"),
                     likeness(a, d).alias("none"), as_string(d).alias("text"), F.size(a).alias("n")).first()
    assert r.part == 1 and abs(r.rest - 0.25) < 0.02 and r.same == 1 and r.none == 0 and r.text == ""
    assert r.merged == 1 and abs(r.n - 5997) < 200


def test_short_passages_are_found_in_long_texts(spark):
    words = [f"w{i}" for i in range(6000)]
    rows = [(" ".join(words), " ".join(words[150 * i:150 * i + n]), " ".join([*words[150 * i:150 * i + n], *"abcdefgh"]), n)
            for n in (8, 15, 30) for i in range(30)]
    a, b, c = (fingerprint(F.col(x)) for x in "abc")
    found = spark.createDataFrame(rows, "a string, b string, c string, n int").select(
        "n", F.size(b).alias("size"), containment(b, a).alias("whole"), containment(c, a).alias("part")).collect()
    assert all(r.size > 0 and r.whole == 1 and r.part > 0 for r in found)
    for n in (8, 15, 30):
        parts = [r.part for r in found if r.n == n]
        assert np.mean(parts) == pytest.approx((2 * n - 6) / (2 * n + 10), abs=0.08)


def test_license_expressions():
    assert evaluate("(GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT) AND BSD-3-Clause") == ({"gpl", "mit", "bsd"}, 1.0)
    assert evaluate("MIT OR Apache-2.0 AND GPL-3.0-only")[1] == 1.0
    assert evaluate("(MIT OR Apache-2.0) AND GPL-3.0-only")[1] == 0.3
    assert evaluate("") == evaluate(")") == (set(), 0.0)
    assert evaluate("((MIT OR")[0] == {"mit"}


def test_license_places(spark, no_docs):
    texts = ["Under the MIT-License; or the Apache\nlicense, or CC BY 4.0", "emit license", None,
             "x SPDX-License-Identifier: GPL-3.0-only\nmore"]
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(found[0])[1:6] == (13, 3, 2, 9, "apache,cc-by,mit")
    assert [r.labels for r in found[1:]] == ["", "", "gpl"]
    assert license_scan(no_docs).collect() == []


PAGE = """<html><head><title>T</title><script>var x="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
{open}<h1>A &amp; B</h1><p>First   paragraph<br>goes <b>on</b> here.<p>Second one.<form>Sign up</form>
<div class="reader comments"><p>Nice text, thank you for it!</p></div>{close}
<aside>Read also</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_out_the_surroundings(spark):
    expected = "A & B\n\nFirst paragraph goes on here.\n\nSecond one."
    for name in ("article", "main", "div"):
        assert main_text(PAGE.format(open=f"<{name}>", close=f"</{name}>")) == expected
    pages = spark.createDataFrame([(1, "u", None), (2, None, "<nav>x</nav>"), (3, "v", "<p>é</p")],
                                  "page_id long, url string, html string")
    assert [(r.page_id, r.text, r.n_chars) for r in page_texts(pages).orderBy("page_id").collect()] == [
        (1, "", 0), (2, "", 0), (3, "é", 1)]


def test_wrappers_named_like_furniture_keep_their_article():
    expected = "A & B\n\nFirst paragraph goes on here.\n\nSecond one."
    for name in ("layout has-sidebar", "no-sidebar", "search-results", "menu-open"):
        for tag in ("article", "main"):
            page = PAGE.format(open=f'<div class="{name}"><div class="sidebar">Most read</div><{tag}>', close=f"</{tag}></div>")
            assert main_text(page) == expected
        long = "A sentence of the article that goes on for a while. " * 9
        assert main_text(f'<body><div id="{name}"><p>{long}</p></div><div class="sidebar">Most read</div>') == long.strip()


SENTENCE = "A sentence of the story that goes on for a while, and then on."


def test_sections_of_an_article_stay_whatever_their_ids():
    page = (f'<article><h1>T</h1><p>{SENTENCE}</p><h2 id="related-work">Related work</h2><p>{SENTENCE}</p><h2 id="search">Search'
            f'</h2><section id="responses"><p>{SENTENCE}</p></section><section id="comments"><p>Nice</p></section></article>')
    assert main_text(page).split("\n\n") == ["T", SENTENCE, "Related work", SENTENCE, "Search", SENTENCE]


def test_unnamed_menus_are_left_out_at_every_level():
    menu = "<div>" + " ".join(f"<a href={i}>Go to page {i}</a>" for i in range(5)) + "</div>"
    story = f"<p>{SENTENCE} {SENTENCE} <a href=x>link</a></p><p>{SENTENCE}</p>"
    for page in (f"{menu}{story}", f"<div>{menu}{story}</div>", f"<div><div>{menu}</div><div>{story}</div></div>"):
        assert main_text(f"<body>{page}</body>").split("\n\n") == [f"{SENTENCE} {SENTENCE} link", SENTENCE]


def test_teasers_and_neighbouring_articles():
    card = f'<article class="card"><p>Teaser {SENTENCE * 6}</p></article>'
    story = f"<p>{SENTENCE * 3}</p>"
    assert main_text(f"<body><main>{card}{story * 4}</main>").split("\n\n") == [SENTENCE * 3] * 4
    assert main_text(f"<body><main>{card}<div>{story * 4}</div></main>").split("\n\n") == [SENTENCE * 3] * 4
    parts = f"<article>{story}</article>" * 2 + "<article><a href=1>More on this</a></article>"
    assert main_text(f"<body>{parts}").split("\n\n") == [SENTENCE * 3] * 2


def test_classifier_learns_from_all_unlabelled_documents(spark, monkeypatch):
    from tidecast.llm import quality_classifier
    seen = []
    fit = quality_classifier._fit
    monkeypatch.setattr(quality_classifier, "_fit", lambda rows, view: seen.append(rows.count()) or fit(rows, view))
    rows = [(i, "fine clear" if i % 2 else "junk spam", "en", f"s{i % 2}") for i in range(12_400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, good int")
    assert quality_scores(docs, labels).filter(F.col("kept") == (F.col("doc_id") % 2 == 1)).count() == len(rows)
    assert max(seen) > 12_000


def test_classifier_on_held_out_documents(spark):
    draw = np.random.default_rng(3)
    good = draw.random(900) < 0.6
    rows = [(i, " ".join(draw.choice(["fine", "clear", "plain"] if g else ["junk", "spam", "###"], 3).tolist()
                         + draw.choice([f"w{k}" for k in range(50)], 20).tolist()),
             "en", f"s{int(g) if draw.random() < 0.8 else 2}") for i, g in enumerate(good.tolist())]
    docs = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good.tolist()) if i < 300], "doc_id long, good int")
    found = {r.doc_id: r.kept for r in quality_scores(docs, labels).collect()}
    assert len(found) == 901
    assert np.mean([found[i] == good[i] for i in range(300, 900)]) > 0.95
    unlabelled = quality_scores(docs, labels.filter("good = 1")).collect()
    assert all(r.kept and r.score is None for r in unlabelled)


def test_pipeline_stages_keep_columns(spark, docs, no_docs):
    _tokenizer_path()
    for table in (docs, no_docs):
        now = table
        for name, stage in corpus_pipeline.STAGES:
            now = stage(spark, now, "")
            assert name == "packing" or now.columns == docs.columns
        now.collect()
