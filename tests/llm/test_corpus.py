"""Filters and searches over documents against brute-force versions, on small and odd tables."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
import xxhash

from kerbside.llm import decontamination, language_id, license_scan, quality, secret_scan, simhash, url_filter
from kerbside.llm.components import components

SCHEMA = "doc_id long, text string, words string, id long"  # the last two clash with inner names


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)


# Made-up words, so that windows and fingerprints are easy to follow.
LONG = " ".join(f"w{i}" for i in range(40))
TEXTS = [
    (1, None), (2, ""), (3, "  \n"), (4, LONG), (5, "intro " + LONG.upper() + " outro"), (6, " ".join(["the"] * 60)),
    (7, "A short ITEM here"), (8, "a short"), (4, LONG), (None, "a short item"), (9, " ".join(f"w{i}" for i in range(5, 19)) + " x" * 400),
]
ITEMS = [(10, LONG), (11, "a short item"), (12, None), (13, " !! "), (14, " ".join(["the"] * 14)), (15, "a short item")]


def _item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


@pytest.mark.parametrize("per_pass", [500_000, 7])
def test_contamination_equals_brute_force(spark, per_pass):
    windows = {}
    for item, text in ITEMS:
        words = _item_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    want = []
    for doc, text in TEXTS:
        words, hit, items = _item_words(text), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= of
        want.append((doc, len(words), len(hit), len(items), bool(hit) and 20 * len(hit) >= len(words)))
    docs, items = _docs(spark, TEXTS), spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.contamination(docs, items, windows_per_pass=per_pass)
    rows = [(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found.collect()]
    assert Counter(rows) == Counter(want)
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert Counter(r.doc_id for r in clean.collect()) == Counter(w[0] for w in want if not w[-1])
    assert decontamination.contamination(docs, items.limit(0)).filter("contaminated").count() == 0
    assert decontamination.contamination(docs.limit(0), items).count() == 0


def test_fingerprint_and_groups_equal_brute_force(spark):
    base = [f"word{i}" for i in range(300)]
    near = [(20 + k, " ".join(base[:k] + ["changed"] + base[k + 1 :])) for k in range(0, 300, 30)]
    rows = TEXTS + near
    docs = _docs(spark, rows)
    prints = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    found = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert Counter(found) == Counter((rows[i][0], prints[i], least[group[i]]) for i in range(len(rows)))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(least.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 200), (301, 300), (300, 301)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 300: 300, 301: 300}


def test_quality_counts_equal_brute_force(spark):
    texts = [*TEXTS, (30, "a b c d a b c # x"), (31, "one\none\n\n\none two\r\nx | y"), (32, "a b a b a b")]
    labels = spark.createDataFrame([(4, 1), (5, 1), (6, 0), (None, 1)], "doc_id long, quality int")
    found = quality.quality(_docs(spark, texts), labels).collect()

    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        hit = {i + k for i, r in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[r] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit)

    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((i, *counts(t)) for i, t in texts)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_threshold_comes_from_labelled_texts(spark):
    # Made-up words; in bad texts one in twelve is junk, so that their ratios lie close to those of good ones.
    pick = random.Random(5)
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        rows.append((i, " ".join(f"junk{pick.randrange(9)}" if bad and k % 12 == 0 else f"w{pick.randrange(300)}" for k in range(240))))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    found = quality.quality(_docs(spark, rows), labels).filter("doc_id >= 200").collect()
    wrong = [r.doc_id for r in found if r.kept != (r.doc_id % 4 > 0)]
    assert len(found) == 200 and len(wrong) <= 6
    assert quality.best_threshold([0.1, 0.3, 0.2], [-0.5, -0.1]) == pytest.approx(0.0)
    assert quality.best_threshold([], [0.1]) < -1e9 and quality.best_threshold([0.2, 0.1], []) == 0.1
    assert quality.bucket_count(0) <= quality.bucket_count(10**7) < quality.bucket_count(10**9) < quality.bucket_count(10**12)


def test_language_id_on_held_out_texts(spark):
    # Made-up words from two different sets of syllables.
    kinds = {"aa": ["lo", "mi", "ta", "re"], "bb": ["schu", "krz", "ent", "ung"]}
    rows = []
    for lang, parts in kinds.items():
        for i in range(60):
            words = [parts[(i * k) % 4] + parts[(i + k) % 4] for k in range(1, 40)]
            rows.append((len(rows), " ".join(words), lang))
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34 !", "bb"), (902, "x", None)], "doc_id long, text string, lang string")
    fitted = language_id.fit(docs.filter("doc_id % 3 <> 0"))
    found = {r.doc_id: (r.lang, r.language) for r in language_id.with_language(docs, fitted).collect()}
    assert all(judged.lang == lang for i, (lang, judged) in found.items() if i < 900)
    assert found[900][1] == found[901][1] == ("und", 0.0, False)
    assert all(0 <= judged.score <= 1 for _, judged in found.values())
    empty = language_id.fit(docs.limit(0))
    assert {r.language.lang for r in language_id.with_language(docs, empty).collect()} == {"und"}


def test_language_id_knows_languages_with_few_texts(spark):
    # Made-up words; each language has a single text, longer than its share of the sample.
    parts = ["lo", "schu", "krz", "mi", "vay", "ptu", "eng", "oxo", "dje", "fir"]
    rows = [(i, " ".join(p + q for q in (p, "a", "e", "u")) * 50, f"l{i}") for i, p in enumerate(parts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for chars in (4_000_000, 10):
        found = language_id.with_language(docs, language_id.fit(docs, chars_per_language=chars)).collect()
        assert all(r.language.lang == r.lang and r.language.accepted for r in found)


def test_url_verdicts(spark):
    rules = [("org", "/", "allow"), ("bad.org", "/x", "block"), ("bad.org", "/x/ok", "allow")]
    urls = [
        None, "", "no scheme", "http://BAD.org/x1?y", "http://sub.bad.org/x/ok/1#z", "http://notbad.org/x", "https://a.net/x",
        "http://bad.org", "http://bad.org?/x", "http://a.org/x://b", "http://bad.org/x1?y",
    ]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.url_verdicts(pages, table).collect()}
    none = (None, "allow")
    assert [found[i] for i in range(len(urls))] == [
        none, none, none, ("bad.org/x", "block"), ("bad.org/x/ok", "allow"), ("org/", "allow"), none, none, none,
        ("org/", "allow"), ("bad.org/x", "block"),
    ]
    assert url_filter.url_verdicts(pages, table.limit(0)).filter("verdict = 'allow'").count() == len(urls)


def test_single_addresses_equal_brute_force(spark):
    rng = random.Random(3)
    hosts, paths = ["a.org", "b.a.org", "c.net", "d.net"], ["", "/", "/x", "/x/", "/x?q=1", "/y#z"]
    forms = ["http://{}{}", "https://www.{}{}", "HTTP://u@{}:80{}"]

    def plain(host, path):
        return host + path.split("#")[0].rstrip("/")

    picked = {(h, p): rng.choice(["allow", "block"]) for h in hosts for p in paths if rng.random() < 0.5}
    verdicts = {}
    for (h, p), v in picked.items():
        verdicts[plain(h, p)] = max(v, verdicts.get(plain(h, p), ""))
    many = [(f"http://site{i}.com/{i}", "block") for i in range(100_000)]
    table = spark.createDataFrame([(rng.choice(forms).format(h, p), v) for (h, p), v in picked.items()] + many, "url string, verdict string")
    urls = [(rng.choice(forms).format(h, p), plain(h, p), h) for h in hosts for p in paths for _ in range(3)]
    urls += [("http://site7.com/7", "site7.com/7", ""), ("http://site7.com/8", "site7.com/8", ""), (f"http://{'a.' * 100_000}c.net/", "-", "")]
    verdicts["site7.com/7"] = "block"
    rules = spark.createDataFrame([("b.a.org", "/", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    start = time.monotonic()
    found = {r.page_id: r for r in url_filter.url_verdicts(pages, rules, table, default="none").collect()}
    assert time.monotonic() - start < 60
    for i, (url, address, host) in enumerate(urls):
        ruled = host == "b.a.org" and found[i].path.startswith("/") and "@" not in url
        assert found[i].verdict == ("allow" if ruled else verdicts.get(address, "none")), url


def test_secrets(spark):
    # All credentials here are made up for the test.
    text = 'seed = "Zk3jf92hLq0sXp"\ndb_password = seed\ncolour: "Zk3jf92hLq0sXq"\nAPI_KEY: abcdef1\ntoken=abc'
    found = secret_scan.find_secrets(text)
    assert [(text[a:b], secret_scan.KINDS[k]) for a, k, b in found] == [("Zk3jf92hLq0sXp", "named"), ("API_KEY: abcdef1", "assign")]
    assert secret_scan.redacted(text, "[S]").count("[S]") == 2
    docs = spark.createDataFrame([(1, None), (2, ""), (3, text), (3, text), (None, "AKIA" + "Q" * 16)], "doc_id long, spans string")
    rows = secret_scan.scan_secrets(docs, text_col="spans").collect()
    assert sorted(r.n_assign for r in rows) == [0, 0, 0, 1, 1] and sum(r.n_access for r in rows) == 1
    assert secret_scan.redact_secrets(docs, text_col="spans").filter("spans is null").count() == 1


def _named(text):
    return [text[a:b] for a, k, b in secret_scan.find_secrets(text) if secret_scan.KINDS[k] == "named"]


@pytest.mark.parametrize("line", [
    'db_pwd: str = "{}"', 'password: str | None = "{}"', "const apiKey: string = '{}';", 'token?: Map<string, string> = "{}"',
    "Config: pwd={}", 'Config: pwd = "{}"', 'url = "host=db;pwd={}"', 'pwd: Optional[str]="{}"', "pwd={}",
])
def test_secrets_in_typed_and_labelled_lines(line):
    secret = "Zk3jf92hLq0sXp"  # made up for the test
    assert _named(line.format(secret)) == [secret]
    assert secret not in secret_scan.redacted(line.format(secret), "[S]")


def test_secrets_of_several_words_and_private_keys():
    # All credentials here are made up for the test.
    phrase, body = "correct horse battery staple", "MIIabc+/" * 8
    key = f"-----BEGIN PRIVATE KEY-----\\n{body}\\n-----END PRIVATE KEY-----"
    lines = key.replace("\\n", "\n").replace("PRIVATE", "RSA PRIVATE")
    assert _named(f'passphrase = "{phrase}"\ntitle = "{phrase}"') == [phrase]
    assert _named(f'{{"private_key": "{key}\\n", "colour": "red"}}') == [key + "\\n"]
    assert _named(f'colour = "{key}"') == [key] and _named(f"text\n{lines}\ntext") == [lines]
    assert body not in secret_scan.redacted(f"x {lines[:-30]} and more", "[S]")


@pytest.mark.parametrize("text", [
    'db_pwd = """\n{}\n"""', r's = "{{\"db_pwd\": \"{}\", \"a\": 1}}"', "<db_pwd>{}</db_pwd>", "<db_pwd> <![CDATA[{}]]></db_pwd>",
    "a:\n  db_pwd: |\n    {}\n  other: 3", "- name: DB_PWD\n  value: {}", '<add key="DbPwd" value="{}"/>', "define('DB_PWD', '{}');",
    'settings["pwd"] = b"{}"', "run --db-pwd={}", "seed = '{}'\npwd = \"$seed\"",
])
def test_secrets_in_nested_and_marked_up_text(text):
    secret = "Zk3jf92hLq0sXp"  # made up for the test
    found = _named(text.format(secret))
    assert len(found) == 1 and found[0].strip() == secret
    assert secret not in secret_scan.redacted(text.format(secret), "[S]")


def test_secrets_joined_from_parts():
    # All credentials here are made up for the test.
    for text in ('pwd = "Zk3jf92h" + "Lq0sXp"', 'pwd = ("Zk3jf92h"\n  "Lq0sXp")', 'a = "Zk3jf92h"\nb = "Lq0sXp"\npwd = a + b'):
        assert _named(text) == ["Zk3jf92h", "Lq0sXp"]
    assert _named(r'pwd = "Zk3\"jf92hLq0"') == [r"Zk3\"jf92hLq0"]
    assert _named('password_hint = "see the blue notebook please"') == []


def _base_brute_force(text):
    """Every start is tried in turn; of each kind, the leftmost match ends before the next begins."""
    spans = []
    for kind, pattern, least in (
        (0, r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        (1, r"(AKIA[A-Z0-9]+)", 20), (2, r"([0-9a-f]+)", 24),
    ):
        at = 0
        while at < len(text):
            m = re.compile(pattern, re.A | (re.I if kind == 0 else 0)).match(text, at)
            if m and len(m[1]) >= least:
                spans.append((at, kind, m.end()))
            at = m.end() if m else at + 1
    return sorted(spans)


def test_fixed_shapes_equal_brute_force():
    rng = random.Random(5)
    parts = ["password", "Token", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "AKIA", "Q7" * 8, "0123456789ab", "f", "é", "\n", "K", "\u017f"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert [s for s in secret_scan.find_secrets(text) if s[1] < 3] == _base_brute_force(text), text


@pytest.mark.parametrize("unit", ["pwd=a:", 'pwd="', 'pwd=\\"', 's=s+"x"\n', "pwd=pwd+pwd\n", "pwd: |\n ", "<a ", "a--", "\\"])
def test_secrets_in_long_repeated_syntax_take_linear_time(unit):
    start = time.process_time()
    secret_scan.find_secrets(unit * (300_000 // len(unit)))
    assert time.process_time() - start < 20


def test_secrets_of_any_length():
    secret = "Zk3jf92hLq0sXp+/" * 1000  # made up for the test
    for line in ('key_store_pwd = "{}"', "key_store_pwd={}", "n" * 100 + "_pwd: '{}'"):
        assert _named(line.format(secret)) == [secret]
        assert secret_scan.redacted(line.format(secret), "[S]") == line.format("[S]")


def test_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person"
    full = license_scan.LICENSE_TEXTS["MIT"][-1]
    changed = full.replace("without restriction", "with no limits")
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "é " * 9 + "Released under the MIT License."), (4, "intro\n" + changed + "\nend"), (5, notice)],
        "doc_id long, text string",
    )
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert found.keys() == {3, 4}
    assert (found[3].license, found[3].coverage, found[3].start, found[3].end) == ("MIT", 1.0, 18, 48)
    assert found[4].license == "MIT" and 0.9 < found[4].coverage < 1 and found[4].start == 6


def test_one_line_notices_of_common_licenses():
    lines = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Text: CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": "CC-BY-NC-ND-3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "Released under the GNU Affero General Public License v3": "AGPL-3.0",
        "Released under the BSD 2-Clause License.": "BSD-2-Clause", "Released under the BSD 3-Clause License.": "BSD-3-Clause",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Licensed under the Unheard License.": None,
    }
    index = license_scan.LicenseIndex(license_scan.LICENSE_TEXTS)
    found = {line: [f["license"] for f in index.find(f"Some words before. {line} And after.", 0.8)] for line in lines}
    assert found == {line: [name] if name else [] for line, name in lines.items()}
    for name, wordings in license_scan.LICENSE_TEXTS.items():
        assert all([f["license"] for f in index.find(text, 0.8)] == [name] for text in wordings), name


def test_every_notice_of_a_list_is_found():
    lines = ["Released under the MIT License.", "Licensed under CC BY 4.0.", "Released under the BSD 3-Clause License."] * 4
    lines += ["Released under the MIT License."] * 5
    text = " ".join(f"{chr(97 + i)}: {line}" for i, line in enumerate(lines))
    found = license_scan.LicenseIndex(license_scan.LICENSE_TEXTS).find(text, 0.8)
    assert [text[f["start"] : f["end"]] + "." for f in found] == lines
