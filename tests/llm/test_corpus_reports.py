"""Reports that compare documents, against brute force and exact properties."""

import math
import os
import random
import weakref
import zlib
from collections import defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from gavel.llm import articles, components, decontamination, languages, packing, sharding, simhash, urls
from gavel.llm.components import component_roots


def plain_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """The smallest id reachable over pairs of close fingerprints."""
    label = dict.fromkeys(prints.values())
    for fp in label:
        label[fp] = min((i for i, p in prints.items() if p == fp))
    changed = True
    while changed:
        changed = False
        for a in label:
            low = min(label[b] for b in label if (a ^ b).bit_count() <= distance)
            changed |= low < label[a]
            label[a] = low
    return {i: label[p] for i, p in prints.items()}


def test_near_duplicates_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    expected = plain_components(prints, 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_report(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == sorted(set(expected.values()))


@pytest.mark.parametrize("segments", [2, 3])
def test_close_fingerprints_always_meet(spark, segments):
    """Made-up fingerprints in clusters and chains around each other."""
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(40)]
    prints = base + [b ^ sum(1 << k for k in draw.sample(range(64), draw.randint(1, 7))) for b in base for _ in range(12)]
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in set(prints)]
    found = {r.fp: r.root for r in simhash.linked_fingerprints(spark.createDataFrame(signed, "fp bigint"), 4, segments).collect()}
    expected = plain_components(dict(enumerate(p % 2**64 for (p,) in signed)), 4)
    groups, wanted = defaultdict(set), defaultdict(set)
    for i, (p,) in enumerate(signed):
        groups[found[p]].add(i)
        wanted[expected[i]].add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_near_duplicates_of_odd_rows(odd_documents):
    found = simhash.near_duplicates(odd_documents)
    assert found.count() == odd_documents.count()
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, None: None, 7: 7, 8: 8, 2**60 + 1: 2**60 + 1}
    kept = simhash.one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(map(str, [1, 3, None, 7, 8, 2**60 + 1]))
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_one_of_a_group_stays_where_ids_are_shared_between_groups(spark):
    """Made-up texts; rows of different groups share an id or have none."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(5, a), (5, b), (3, b), (None, c), (None, d), (8, d), (9, "alone in its group")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(5, a), (3, b), (None, c), (8, d), (9, "alone in its group")}
    assert kept.count() == 5


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id u", "id + 1 v").unionByName(spark.createDataFrame([(500, 501), (501, 501)], "u bigint, v bigint"))
    found = {r.node: r.root for r in component_roots(links).collect()}
    assert found == {**dict.fromkeys(range(1, 201), 0), 501: 500}


def check_packing(docs, packed, capacity=2048):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    ids = defaultdict(list)
    for r in docs.collect():
        ids[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0])
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert pieces.keys() == ids.keys()
    for doc, copies in ids.items():
        made = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[doc])
        wanted = []
        for own in copies:
            first = len(own) % capacity or capacity
            cuts = [0, *range(first, len(own) + 1, capacity)] if len(own) > capacity else [0, len(own)]
            wanted += [(i, a, b - a, zlib.crc32(b"".join(t.to_bytes(4, "little") for t in own[a:b]))) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        assert made == sorted(wanted)
    return len(sequences), -(-sum(len(i) for c in ids.values() for i in c) // capacity)


@pytest.mark.parametrize("few", [0, 100_000])
def test_a_graph_of_few_links_is_joined_in_one_task(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW", few)
    links = spark.range(300).where("id % 50 > 0").selectExpr("id u", "id - 1 v").repartition(5)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        roots = component_roots(links)
        assert (roots.rdd.getNumPartitions() == 1) == (few > 0)
        assert {r.node: r.root for r in roots.collect()} == {i: i - i % 50 for i in range(300) if i % 50}
    finally:
        spark.conf.set(merging, "true")


def test_packing_is_whole_and_tight(spark, sf001, odd_documents):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    used, least = check_packing(docs, packing.pack_documents(docs))
    assert used <= least * 1.02 + 1
    special = spark.createDataFrame([(90, "a<|endoftext|>b  \n\n c's ½² \u2003x")], "doc_id bigint, text string")
    odd = odd_documents.select("doc_id", "text").unionByName(special)
    check_packing(odd, packing.pack_documents(odd))
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_plans_are_valid_and_optimal_when_small():
    draw = random.Random(3)

    def fewest(items, capacity):
        best = len(items)

        def place(i, rooms):
            nonlocal best
            if len(rooms) >= best:
                return
            if i == len(items):
                best = len(rooms)
                return
            for r in {room for room in rooms if room >= items[i]}:
                left = list(rooms)
                left.remove(r)
                place(i + 1, [*left, r - items[i]])
            place(i + 1, [*rooms, capacity - items[i]])

        place(0, [])
        return best

    worse = 0
    for _ in range(200):
        capacity = draw.randint(5, 20)
        counts = {draw.randint(1, capacity): draw.randint(1, 3) for _ in range(4)}
        runs, used = packing.plan_sequences(counts, capacity)
        filled = defaultdict(int)
        for run in runs:
            for i in range(run.count):
                assert filled[run.sequence + i] == run.offset or run.offset > 0
                filled[run.sequence + i] += run.length
        assert len(filled) == used and max(filled.values()) <= capacity
        items = sorted((s for s, n in counts.items() for _ in range(n)), reverse=True)
        worse += used - fewest(items, capacity)
    assert worse <= 2


def test_shards_match_the_mixture(spark, sf001, odd_documents):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = sharding.shard_report(docs).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [len(s) for s in shards.values()]
    assert len(shards) == 8 and max(sizes) - min(sizes) <= 1 and sum(sizes) == docs.count()
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    for source in {r.source for r in rows}:
        held = [sum(r.source == source for r in s) for s in shards.values()]
        assert max(held) - min(held) <= 1 + 1
    odd = sharding.shard_report(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert sharding.shard_report(odd_documents.limit(0)).count() == 0


def test_languages_on_held_out_documents(spark, sf001, odd_documents):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = languages.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert sum(r.rejected for r in found) <= 0.01 * len(found)
    odd = {r.doc_id: r for r in languages.language_report(odd_documents).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {3, 4, 5}
    assert languages.language_report(odd_documents.limit(0)).count() == 0


def test_foreign_script_is_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    foreign = spark.createDataFrame([(10**9, "река течёт мимо старой мельницы " * 20, None)], docs.schema)
    kept = languages.in_known_language(docs.unionByName(foreign))
    assert kept.columns == docs.columns and kept.where(f"doc_id = {10**9}").count() == 0
    assert kept.count() >= 0.98 * docs.count()


@pytest.mark.parametrize("repeat", [1, 4, 20])
def test_unlearned_languages_in_latin_letters_are_rejected(spark, sf001, repeat):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    texts = [
        "Joki virtaa vanhan myllyn ohi, jossa veljekset jauhoivat ennen vehnää koko laakson tiloille.",
        "A folyó egy régi malom mellett folyik, ahol a testvérek búzát őröltek a völgy minden gazdaságának.",
        "Nehir, iki kardeşin bir zamanlar vadideki her çiftlik için buğday öğüttüğü eski değirmenin yanından akar.",
        "Rzeka płynie obok starego młyna, w którym bracia mielili kiedyś pszenicę dla wszystkich gospodarstw w dolinie.",
    ]
    foreign = spark.createDataFrame([(10**9 + i, " ".join([t] * repeat), None) for i, t in enumerate(texts)], docs.schema)
    assert languages.in_known_language(docs.unionByName(foreign)).where(f"doc_id >= {10**9}").count() == 0


def test_contaminated_documents_are_found(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = {r.item_id: r.text for r in items.collect()}
    exact = {(r.doc_id, i) for r in docs.collect() for i, t in texts.items() if t in (r.text or "")}
    found = {(r.doc_id, r.item_id) for r in decontamination.contamination_report(docs, items).collect()}
    assert exact <= found and len(found - exact) <= 0.05 * len(exact) + 1
    clean = decontamination.without_contamination(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in found}
    assert decontamination.contamination_report(docs, items.limit(0)).count() == 0


def test_short_items_and_items_without_id_are_found(spark):
    """Made-up items of one to five words, two of them without an id."""
    items = [(1, "Zanzibar"), (2, "blue whale"), (3, "seven times eight"), (None, "mount of four winds"), (None, "who wrote the old song"), (4, "five words stand right here")]
    texts = ["they sailed to Zanzibar in the spring", "a blue, whale of a time was had", "whale and blue are words", "seven times eight", "seven eight times over and over"]
    texts += ["on the mount of four winds it snowed", "tell me who wrote the old song, please", "five words stand right here now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, items).collect()}
    assert found == {(0, 1), (1, 2), (3, 3), (5, None), (6, None), (7, 4)}
    assert {r.doc_id for r in decontamination.without_contamination(docs, items).collect()} == {2, 4}


def test_a_large_benchmark_is_searched_one_part_at_a_time(spark, monkeypatch):
    """Made-up items and documents; no part may be built while an earlier one is still held."""
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(12)]
    docs = [(i, f"before {text} after") for i, text in items] + [(50, "nothing of it"), (None, None), (0, "other words")]
    docs, items = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    held, counts, build = weakref.WeakSet(), [], decontamination.ItemIndex.__init__

    def counted(self, part):
        counts.append(len(held))
        held.add(self)
        build(self, part)

    monkeypatch.setattr(decontamination.ItemIndex, "__init__", counted)
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 8)
    found = decontamination.find_contamination(docs, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(12)]
    assert sorted(r.text or "" for r in decontamination.without_contamination(docs, items).collect()) == ["", "nothing of it", "other words"]
    assert counts == [0] * 6


def test_retrieval_matches_full_scoring():
    import numpy as np

    draw = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    index = decontamination.ItemIndex([(i, " ".join(draw.choices(words, k=12))) for i in range(150)])
    queries = [sorted({index.terms[w] for w in draw.choices(words, k=25) if w in index.terms}) for _ in range(40)]
    passage = np.array([i for i, q in enumerate(queries) for _ in q])
    found = {(p, i): s for p, i, s in index.retrieve(passage, np.array([t for q in queries for t in q]), 0.5)}
    weight = defaultdict(float)
    term = np.repeat(np.arange(len(index.terms)), [index.posting[index.first[t + 1]] - index.posting[index.first[t]] for t in range(len(index.terms))])
    for t, i, w in zip(term, index.item, index.weight, strict=True):
        weight[t, i] = w
    expected = {(p, i): s for p, q in enumerate(queries) for i in range(150) if (s := sum(weight[t, i] for t in q)) >= 0.5}
    assert found == pytest.approx(expected)


def test_url_rules_and_model(spark):
    # Made-up addresses; the hosts on both sides have words of their own.
    rows = [(i, f"https://news{i}.example.net/en/story-{i}") for i in range(300)] + [(i, f"http://casino{i}.net/win/{i}") for i in range(300, 600)]
    rows += [(900, "HTTP://WWW.Org/fr/x?y#z"), (901, None), (902, "no-scheme.net/"), (903, "x://net"), (904, "x://a.example.com/de/1"), (905, "x://notnet/")]
    rows += [(910, "https://news7.example.com/en/story-9"), (911, "http://casino7.com/win/9")]
    found = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string")).collect()}
    assert (found[900].host, found[900].path, found[900].rule, found[900].verdict) == ("www.org", "/fr/x", "org/fr/", "allow")
    assert [(found[i].host, found[i].path, found[i].rule) for i in (901, 902, 903)] == [("", "", None), ("", "", None), ("net", "", None)]
    assert found[5].rule == "example.net/en/" and found[305].rule == "net/" and found[904].verdict == "block" and found[905].rule is None
    assert (found[910].verdict, found[911].verdict) == ("allow", "block")


def test_url_scores_match_plain_models(spark):
    """Made-up addresses, some of them learned from, against counts kept in dictionaries."""
    rows = [(1, "http://a.b/News12", True), (2, "http://a.c/news", True), (3, "http://win.b/é", False), (4, "http://a.b/win", None), (5, "", None), (6, None, True)]
    rows += [(7, "http://a.b/News12", True)]

    def grams(url, size):
        chars = ["0" if c.isdigit() else c for c in (url.encode().lower().decode("latin-1"))]
        chars = ["<"] * 6 + ["~" if c > "\x7e" else c for c in chars] + [">"]
        return [tuple(chars[i - size + 1 : i + 1]) for i in range(5, len(chars))]

    def chance(url, side):
        learned = [u for _, u, allowed in rows if u and allowed is side]
        counts = [defaultdict(int) for _ in range(7)]
        for u in learned:
            for size in range(7):
                for gram in grams(u, size) if size else [()] * len(grams(u, 1)):
                    counts[size][gram] += 1
        total = []
        for gram in grams(url, 6)[1:]:
            p = 1 / 128
            for size in range(1, 7):
                part = gram[6 - size :]
                p = (counts[size][part] + 2 * p) / (counts[size - 1][part[:-1]] + 2)
            total.append(math.log(p))
        return sum(total) / len(total)

    found = {r.row: r.score for r in urls.url_scores(spark.createDataFrame(rows, "row bigint, url string, allowed boolean")).collect()}
    assert found == pytest.approx({i: chance(u, True) - chance(u, False) for i, u, _ in rows if u})


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">More</a></li></ul></nav><div class="ad">Buy this now.</div>
%s<h1>The   mill &amp; the river</h1><p><b>It stood there, for years.<br><p>Nobody asked&nbsp;who owned it, or why.</p><p>%s</p>%s
<div class="comments"><p>First! A reader wrote this, and more.</p></div><footer>&copy; example.org, all of it.</footer></body></html>"""


def test_articles_of_pages_with_everyday_names(spark, sf001):
    """Made-up pages whose wrappers carry names of menus and notices."""
    model = articles.fit_articles(spark.read.parquet(f"{sf001}/pages.parquet"))
    body = "The brothers ground wheat, and the valley had bread. " * 5
    menu = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">More</a></li></ul></nav>'
    comments = '<section id="comments" class="comments-area"><ol><li><article class="comment-body"><p>First! A reader wrote this, and much more than that.</p></article></li></ol></section>'
    story = f"<h1>The mill</h1><p>{body}</p><p>Then <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>"
    links = "<div><ul>" + "".join(f'<li><a href="/{i}">Read about farm {i}</a></li>' for i in range(12)) + "</ul></div>"
    shapes = [
        f'<body class="single no-sidebar">{menu}<article>{story}</article>{comments}',
        f'<body class="header-fixed">{menu}<div class="page has-sidebar"><article>{story}</article>{comments}</div>',
        f'<body class="post-template comments-open">{menu}<main><div class="post">{story}</div></main>{comments}',
        f'<body>{menu}<article class="post share-enabled">{story}</article>{comments}',
        f'<body><form action="/" method="post">{menu}<article>{story}</article>{comments}</form>',
        f"<body>{links}<div>{story}</div>",
    ]
    pages = spark.createDataFrame(list(enumerate(shapes)), "page_id int, html string")
    wanted = f"The mill\n{body.strip()}\nThen x=2 holds."
    found = {r.page_id: r.text for r in articles.extract_articles(pages, model).collect()}
    assert found == dict.fromkeys(range(len(shapes)), wanted)
    by_name = {r.page_id: r.text for r in articles.extract_articles(pages).collect()}
    assert by_name[0] == wanted and "farm 3" in by_name[5]  # names alone do not tell a menu without one


def test_text_that_returns_on_a_host_is_no_article():
    """Made-up pages with the same notice inside their articles."""
    page = "<main><p>{0} is a story of its own, told once.</p><p>All rights belong to the mill, as ever.</p></main>"
    features, labels = articles.training_rows([page.format(name) for name in ("Wheat", "Bread", "Water", None)])
    nodes = len(articles.parse_page(page).nodes)
    assert labels[:nodes].tolist() == [1, 1, 1, 0] and len(features) == len(labels)
    assert articles.training_rows([None, "", "<p>x"])[1].size == 0


def test_articles_of_no_pages_and_of_a_very_long_one(spark):
    pages = spark.createDataFrame([(1, "<article>" + "<p>One more line of it.</p>" * 60_000)], "page_id int, html string")
    assert articles.article_report(pages.limit(0).withColumn("url", pages["html"])).count() == 0
    assert articles.extract_articles(pages).first().text.count("\n") == 59_999


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<body>", "", "<select><option>No</select>"])
def test_a_head_without_end_tag_ends_where_the_body_starts(spark, start):
    """Made-up pages; the end tag of a head is optional."""
    head = "<html><head><meta charset=utf-8><title>No</title>\n<noscript><img src=x>No</noscript><noframes>No</noframes><script>var t='<p>';</script>\n"
    pages = spark.createDataFrame([(1, f"{head}{start}The mill stood there.</body></html>")], "page_id bigint, html string")
    assert articles.extract_articles(pages).first().text == "The mill stood there."


def test_articles_of_marked_and_unmarked_pages(spark, sf001):
    """Made-up pages with and without an article element."""
    body = "The brothers ground wheat, and the valley had bread. " * 5
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html")
    model = articles.fit_articles(pages)
    made = [(1, PAGE % ("<article>", body, "</article>")), (2, PAGE % ('<div id="story">', body, "</div>")), (3, None), (4, ""), (5, "<p>a<")]
    found = {r.page_id: r.text for r in articles.extract_articles(spark.createDataFrame(made, "page_id bigint, html string"), model).collect()}
    wanted = f"The mill & the river\nIt stood there, for years.\nNobody asked who owned it, or why.\n{body.strip()}"
    assert found[1] == wanted and found[2] == wanted and found[3] == "" and found[4] == ""
    text = {r.page_id: r for r in articles.extract_articles(pages.withColumn("page", pages["html"]), model).collect()}
    for r in text.values():
        start = r.page.index("<article>")
        inner = articles.parse_page(r.page[start:].split("<footer>")[0])
        whole = articles._text(inner, [True] * len(inner.nodes))
        assert r.text == whole
