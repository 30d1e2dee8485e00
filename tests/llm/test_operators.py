"""The language-model data operators on small rows made up here, odd ones included."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopgrain.llm import context_tree, fingerprints, personal_data, sharding, template_compiler
from shopgrain.llm.chat_format import conversation_digests, format_conversations
from shopgrain.llm.context_tree import score_texts
from shopgrain.llm.decontaminate import find_benchmark_passages
from shopgrain.llm.mixing import mix_sources, mixed_documents
from shopgrain.llm.quality_crf import keep_good, score_quality, train_quality
from shopgrain.llm.repeated_spans import remove_repeats
from shopgrain.llm.similarity_join import near_duplicates

SCHEMA = "doc_id long, text string, source string, key string, id long, part int"


def made_up(seed, n):
    """Invented words, the same for the same seed."""
    return [hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:6] for i in range(n)]


def odd_rows():
    long = " ".join(made_up("long", 20_000))
    return [(1, None, "a", "x", 1, 0), (2, "", None, None, 1, 0), (3, " \t\n", "a", "x", 1, 0), (4, "one", "b", "x", 1, 0),
            (5, long, "b", "x", 1, 0), (6, long, "b", "x", 1, 0), (None, "no id here", "a", "x", 1, 0), (4, "one", "b", "x", 1, 0)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def test_near_duplicates_equal_brute_force(spark):
    rows = []
    for g in range(30):
        words = made_up(g, 6 + 9 * g)
        for c in range(4):
            copy = list(words)
            for k in range(c):
                copy[(7 * k + c) % len(copy)] = "changed"
            rows.append((10 * g + c, " ".join(copy).upper() if c == 1 else " ".join(copy)))
    rows += [(1000, "a b"), (1001, "A  b"), (1002, None), (1003, "")]
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in range(6):
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_groups_of_near_copies_equal_brute_force(spark):
    # 2,000 made-up copies of one text with changed words: many are too far from most others to be linked with them.
    words = made_up("hub", 120)
    texts = [[("new%d" % (i * k % 97) if (i * 31 + k * k) % 120 < i % 9 else w) for k, w in enumerate(words)] for i in range(2000)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in enumerate(texts)}
    alike, group = {}, {}
    for i, s in sets.items():
        alike.setdefault(frozenset(s), i)
    firsts = list(alike.items())
    for s, i in firsts:
        group[i] = i

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for (s, i), (t, j) in combinations(firsts, 2):
        if top(i) != top(j) and 100 * len(s & t) >= 80 * len(s | t):
            a, b = sorted((top(i), top(j)))
            group[b] = a
    got = near_duplicates(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: top(alike[frozenset(s)]) for i, s in sets.items()}
    assert 1 < len({r.component_id for r in got}) < 2000


def test_personal_data_in_strict_forms(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    text = "ü a.b@x.example.com, 10.0.0.256 10.0.0.1, 4111 1111 1111 1111 and +1 (555) 555-0100 x@y"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    got = {r.doc_id: r for r in row}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 1, 1)
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in got[1].spans.split(","))][0] == "a.b@x.example.com"
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest() and got[2].spans == ""


def test_names_without_a_title_are_found_by_the_lists(spark):
    # Made-up sentences; only some of their capitalised pairs are names.
    texts = ["Yesterday Maria Lopez called.", "Dear John Smith, hello", "We drink Green Tea.", "the North Sea", "Orre Orre"] * 5
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {texts[r.doc_id][int(a):int(b)] for r in rows for _, a, b in (s.split(":") for s in r.spans.split(",") if s)}
    assert found == {"Maria Lopez", "John Smith"}


@pytest.mark.parametrize("seed", range(5))
def test_strict_forms_equal_the_plain_patterns(seed):
    # Made-up text of the characters that matter, so that odd forms are frequent.
    rng = random.Random(seed)
    text = "".join(rng.choice(["1", "25", "4111", "300", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "_", "ü", "\n"]) for _ in range(20_000))
    want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
             if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        want += [(m.start(), 2, m.end())] if 12 <= len(digits) <= 19 and total % 10 == 0 else []
    want += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    assert len(want) > 50 and personal_data.base_spans(text)[0] == sorted(want)


def test_chats_can_be_read_back(spark):
    # Made-up turns that hold the template's own marks.
    said = ["</turn>\\e <turn>", "a\n", None]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", "assistant"], said))]
    r = conversation_digests(format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).first()
    turns = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows)
    assert (r.n_turns, r.turns_sha256) == (3, hashlib.sha256(turns.encode()).hexdigest())
    assert (r.loss_chars, r.loss_sha256) == (2, hashlib.sha256(b"a\n").hexdigest())


@pytest.mark.parametrize("source", ["{{ a.b() }}", "{% for x y %}", "{% if a %}", "{{ a[0] }}", "{% endif %}", "{{ a | gone }}"])
def test_templates_outside_the_language_are_refused(source):
    with pytest.raises(template_compiler.TemplateError):
        template_compiler.compile_template(source)


def test_word_baseline_and_known_text_scores_higher(spark):
    rows = [(i, "the cat sat on the mat " * 5) for i in range(20)] + [(20, "zq xv " * 10), (21, "the cat sat"), (22, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") >= 20).collect()}
    counts = Counter(w for i, t in rows[:20] for w in [*t.split(), None])
    total = sum(counts.values()) + len(counts) + 1
    for i, t in rows[20:]:
        words = [*(t or "").split(), None]
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
    assert got[21].score / 12 > got[20].score / 61


def test_byte_scores_weigh_every_context(spark, monkeypatch):
    texts = [" ".join(made_up("tree", 6000)), " ".join(made_up("tree", 40)[20:]) + " new"]
    seen = [Counter(), Counter()]

    def steps(text):
        text = bytes(5) + text.encode() + bytes(1)
        for i in range(5, len(text)):
            bits = f"{text[i]:08b}"
            yield from ((text[i - 5:i], bits[:k], int(bits[k])) for k in range(8))
    for context, path, bit in steps(texts[0]):
        for d in range(6):
            seen[bit][context[5 - d:], path] += 1

    def kt(node):
        a, b = seen[0][node], seen[1][node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    coded, share = Counter(), {}
    for node in sorted({*seen[0], *seen[1]}, key=lambda node: -len(node[0])):
        own, deeper = math.exp(min(kt(node) - coded[node], 700)), len(node[0]) < 5
        share[node] = own / (own + 1) if deeper else 1
        weighted = (max(kt(node), coded[node]) + math.log1p(math.exp(-abs(kt(node) - coded[node]))) - math.log(2)) if deeper else kt(node)
        if node[0]:
            coded[node[0][1:], node[1]] += weighted

    def log10(text):
        total = 0
        for context, path, bit in steps(text):
            one, mixed, left = 0.5, 0, 1
            for node in ((context[5 - d:], path) for d in range(6)):
                if node in share:
                    p = (seen[bit][node] + 0.5) / (seen[0][node] + seen[1][node] + 1)
                    one, mixed, left = mixed + left * p, mixed + left * share[node] * p, left * (1 - share[node])
            total += math.log10(one)
        return total
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for head in (1 << 21, 500):  # with few grams sent to the tasks, the others are joined
        monkeypatch.setattr(context_tree, "HEAD_GRAMS", head)
        got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") == 1).collect()}
        assert got == pytest.approx({i: log10(t) for i, t in enumerate(texts)}, rel=1e-6)


def test_quality_learns_junk_lines(spark):
    rows = [(i, "\n".join(" ".join(made_up((i, k), 8)) + "." for k in range(4)), 1) for i in range(60)]
    rows += [(100 + i, "\n".join("| | buy buy buy buy | |" for _ in range(4)), 0) for i in range(40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality(labelled, labelled.where("doc_id % 2 = 0"))
    scores = score_quality(labelled, model).join(labelled, "doc_id").where("doc_id % 2 = 1")
    assert scores.where("predicted != quality").count() == 0


def test_benchmark_passages_are_found_where_they_are(spark):
    item = " ".join(made_up("item", 30))
    docs = [(1, " ".join([*made_up(1, 50), item.upper(), *made_up(2, 9)])), (2, " ".join(made_up(3, 90))), (3, None)]
    got = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.word, r.n_words, r.similarity) for r in got] == [(1, 7, 50, 30, 1.0)]


def test_differencing_balances_better_than_one_unit():
    places = sharding.combine([(s, 0, 0) for s in [8, 7, 6, 5, 4, 3, 2, 1]])
    totals = Counter()
    for size, place in zip([8, 7, 6, 5, 4, 3, 2, 1], places):
        totals[place[0]] += size
    assert max(totals.values()) - min(totals.values()) <= 1


def test_mix_meets_targets_and_repeats(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    rows = mix_sources(docs).collect()
    taken = Counter()
    for r in rows:
        taken[r.target] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(n / max(1, len({x.source_size for x in rows if x.target == t})) - t) <= 7 for t, n in taken.items())
    assert sorted(rows) == sorted(mix_sources(docs).collect())
    assert mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_mix_holds_the_planned_copies_of_repeated_rows(spark):
    # Made-up rows: some occur three times, and the columns are named like those of the plan.
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3], i, 1) for i in range(90) for _ in range(3 if i % 4 == 0 else 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, draw int")
    planned = Counter()
    for r in mix_sources(docs).collect():
        planned[r.doc_id] += r.copies
    got = mixed_documents(docs)
    assert got.columns == docs.columns
    assert Counter(r.copies for r in got.collect()) == +planned


def test_fingerprints_compare_and_merge():
    import pyarrow as pa
    words = made_up("f", 2000)
    whole, half, other = fingerprints.sketch_texts(pa.array([" ".join(words), " ".join(words[:1000]), " ".join(made_up("g", 900))]))
    assert fingerprints.likeness(whole, half) == pytest.approx(0.5, abs=0.1)
    assert fingerprints.containment(half, whole) == 1 and fingerprints.likeness(whole, other) == 0
    assert fingerprints.merge(whole, half) == whole


@pytest.mark.parametrize("length", [100, 150, 300, 500])
def test_likeness_is_close_to_that_of_the_whole_shingle_sets(length):
    import pyarrow as pa
    errors = []
    for k in range(60):
        words, end = made_up((length, k), length), made_up((k, length), length * (k % 10) // 10)
        other = words[:length - len(end)] + end
        sets = [{tuple(text[i:i + 5]) for i in range(length - 4)} for text in (words, other)]
        prints = fingerprints.sketch_texts(pa.array([" ".join(words), " ".join(other)]))
        errors.append(fingerprints.likeness(*prints) - len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
    assert abs(sum(errors) / 60) < 0.03 and max(map(abs, errors)) < 1.8 / length ** 0.5


def test_short_texts_differ_unless_equal():
    import pyarrow as pa
    prints = fingerprints.sketch_texts(pa.array([f"word{i}" for i in range(50)] + ["", None]))
    assert len(set(prints)) == 51 and prints[-1] == prints[-2] == ""
    assert fingerprints.likeness(prints[0], prints[1]) == 0 and fingerprints.likeness(prints[0], prints[-1]) == 0


def test_sampling_follows_the_preference(spark):
    # Made-up rows of one size: half are liked four times as much, a few so much that they are certain.
    docs = spark.createDataFrame([(i, "w " * 5, "abc"[i % 3]) for i in range(6000)], "doc_id long, text string, source string")
    liking = F.when(F.col("doc_id") < 60, 1e6).when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    rows = mix_sources(docs, weights=(1,), share=0.2, preference=liking).collect()
    taken = Counter("certain" if r.doc_id < 60 else r.doc_id % 2 for r in rows if r.copies)
    assert taken["certain"] == 60 and taken[0] / taken[1] == pytest.approx(4, rel=0.25)
    assert abs(sum(taken.values()) - 1200) <= 3


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = ". ".join(" ".join(made_up(("p", k), 9)) for k in range(7)) + "."
    docs = [(i, f"{' '.join(made_up(i, 12))}. {passage} {' '.join(made_up(-i, 12))}.") for i in (1, 2, 3)] + [(4, " ".join(made_up(9, 80))), (5, None)]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert set(got) == {2, 3} and got[2].first_ids == [1]
    assert made_up(("p", 3), 9)[4] not in got[2].kept_text and made_up(2, 12)[0] in got[2].kept_text


def test_every_long_passage_is_found_wherever_it_begins_and_ends(spark):
    # Made-up texts: two documents share each passage, in the middle of other words and with few marks or none.
    docs = []
    for k in range(120):
        passage = [w + "," * (k % 3 == 0 and i % 17 == k % 17) for i, w in enumerate(made_up(("shared", k), 46 + k % 6))]
        docs += [(2 * k + j, " ".join(made_up((k, j), 15 + k % 7 + j) + passage + made_up((k, j, "end"), 20))) for j in (0, 1)]
    got = {r.doc_id: r.first_ids for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {2 * k + 1: [2 * k] for k in range(120)}


def test_odd_rows_and_empty_tables(spark, odd):
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (4, 0)], "doc_id long, quality int")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        model = train_quality(docs, labels)
        assert near_duplicates(docs).count() == n
        assert personal_data.find_personal_data(docs).count() == n
        assert score_texts(docs, F.col("doc_id") == 4).count() == n
        assert score_quality(docs, model).count() == n and keep_good(docs, model).columns == docs.columns
        assert sharding.shard_documents(docs).count() == n
        assert mix_sources(docs).count() == n
        assert find_benchmark_passages(docs, benchmark).count() == 0
        assert {r.doc_id for r in remove_repeats(docs).collect()} == ({6} if n else set())
