import itertools
import random

import pytest

from quarry.llm.html_blocks import leaf_blocks
from quarry.llm.html_text import Extractor, page_model
from quarry.llm.labelled_pages import MAIN, labelled_pages
from quarry.llm.language import document_languages, language_column, learn_profiles
from quarry.llm.toxicity import QUOTED, WORD, FuzzyTrie, document_toxicity, drop_toxic, finds, learn_toxicity


def test_pages_not_seen_in_training():
    extractor = Extractor(page_model())
    right = 0
    for page in labelled_pages(100, seed=31):
        expected = "\n".join(b.text[1:] for b in leaf_blocks(page) if b.text.startswith(MAIN))
        right += extractor.main_text(page.replace(MAIN, "")) == expected
    assert right >= 95


# Made-up pages: what is not the article stands between its paragraphs, markup is damaged, or a table lays the page out.
FIRST, SECOND = "Main text runs here for a good while. It has more than one sentence.", "And the story goes on after that, in a calm way."
FRAME = "<html><body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>{}<footer><p>All rights reserved.</p></footer></body></html>"


@pytest.mark.parametrize(
    "between",
    [
        "<div class='ad'>Buy our shoes today.</div>", "<aside><p>Did you know this fact?</p></aside>", "<footer><p>Posted in news.</p></footer>",
        "<form><p>Sign up for our letter.</p></form>", "<div class='cookie notice'>We use cookies here.</div>", "<!-->", "<!-- a --!>", "<img alt=5\">",
    ],
)
def test_article_without_what_stands_in_it(between):
    page = FRAME.format(f"<article><p>{FIRST}</p>{between}<p>{SECOND}</p></article>")
    assert Extractor(page_model()).main_text(page) == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize("tag", ["<p class=lead\">", "<p title=it's>", "<p title = 'a > b'>"])
def test_stray_quotation_marks_hide_nothing(tag):
    assert Extractor(page_model()).main_text(FRAME.format(f"<article>{tag}{FIRST}</p><p>{SECOND}</p></article>")) == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize("menu", ["<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul>", "<a href=/>Home</a><br><a href=/n>News of today</a>"])
def test_table_layout(menu):
    page = f"<html><body><table><tr><td>{menu}</td><td><p>{FIRST}</p><p>{SECOND}</p></td></tr></table></body></html>"
    assert Extractor(page_model()).main_text(page) == f"{FIRST}\n{SECOND}"


def test_best_labels_equal_those_of_all_sequences():
    chance = random.Random(2)
    model = page_model()
    for n in range(1, 9):
        scores = [chance.uniform(-4, 4) for _ in range(n)]

        def total(labels):
            return sum(s for s, label in zip(scores, labels) if label) + sum(model.steps[a][b] for a, b in zip(labels, labels[1:]))

        assert total(model.decode(scores)) == pytest.approx(max(map(total, itertools.product((0, 1), repeat=n))))


def test_broken_and_odd_pages():
    extractor = Extractor(page_model())
    assert extractor.main_text("") == ""
    page = "<nav><a href='/'>Home</a></nav><article><p>One &amp;\n two&nbsp;&#233;.<p>Three<br>four.<script>var a = '<p>'</script><!-- no"
    assert extractor.main_text(page) == "One & two é.\nThree four."
    assert extractor.main_text("<article><p>Whole text.</p><p class='x") == "Whole text."
    assert len(leaf_blocks("<a \"" * 20_000)) == 0


def test_text_after_a_self_closed_drawing():
    page = "<article><p>One.</p><svg class='line' /><p>Two.</p><svg/><p>Three.</p><svg><text>Seen?</text></svg><p>Four.</p></article>"
    assert [b.text for b in leaf_blocks(page)] == ["One.", "Two.", "Three.", "Four."]
    assert Extractor(page_model()).main_text(page) == "One.\nTwo.\nThree.\nFour."


def test_languages_of_held_out_documents(spark, small_tables):
    truth = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, small_tables).where("held_out").join(truth, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()


def test_languages_of_odd_texts(documents):
    rows = [("la", "arma virumque cano"), ("xx", "zzz zz zzz"), (None, "zzz"), ("la", None)]
    table = documents(rows, "lang string, text string")
    profiles = learn_profiles(table)
    assert set(profiles) == {"la", "xx"}
    texts = documents([("arma cano",), ("zz",), (None,), ("12 !",)], "text string")
    got = [r[0] for r in texts.select(language_column(profiles, texts["text"])["lang"]).collect()]
    assert got == ["la", "xx", "und", "und"]
    assert learn_profiles(table.limit(0)) == {}


def test_one_edit_is_found():
    trie = FuzzyTrie(("blockhead", "oaf"))  # a made-up word list
    found = [trie[w] for w in ("blockhead", "blokhead", "bl0ckhead", "blockheads", "blokhed", "oaf", "oak")]
    assert found == [(0, 0), (0, 1), (0, 1), (0, 1), None, (1, 0), None]


def test_finds_equal_plain_edit_distance():
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    words = ["".join(w) for n in range(3, 7) for w in itertools.product("ab", repeat=n)]
    terms = tuple(words[5::9])
    trie = FuzzyTrie(terms)
    for word in words:
        near = [(edits(word, t), n) for n, t in enumerate(terms)]
        best = min((e for e in near if e[0] == 0 or e[0] == 1 and len(terms[e[1]]) >= 5), default=None)
        assert trie[word] == (best and (best[1], best[0])), word


def test_an_accent_is_one_edit():
    trie = FuzzyTrie(("blockhead", "crétin"))  # a made-up word list
    texts = ["cretin", "CRÉTIN", "cre\u0301tin", "crétîn", "crtin", "blóckhead", "blockheadé", "“Blockhead”", "crètîn"]
    keys = [(1, 1), (1, 0), (1, 0), (1, 1), (1, 1), (0, 1), (0, 1), (0, 0)]
    assert [list(finds(text, trie)) for text in texts] == [[key] for key in keys] + [[]]


def test_lower_case_keeps_word_ends():
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    assert all(bool(WORD.fullmatch(c)) == bool(WORD.fullmatch(c.lower())) for c in letters if c != c.lower())


def test_quotation_marks_are_paired():
    trie = FuzzyTrie(("blockhead",))  # a made-up word list and made-up sentences
    long = "and so on and on, " * 10
    abuse = [
        '"Come in," he said, you blockhead, "and sit."',
        "“Come in,” he said, you blockhead, “and sit.”",
        "« Entrez », dit-il, blockhead, « et asseyez-vous. »",
        'A 5" pipe, you blockhead, and a 6" pipe.',
        '"Never closed, you blockhead, he said. "Come in."',
        "It’s you, blockhead, and the dogs’ fault.",
    ]
    quoted = [
        f'"{long} you blockhead {long}" he read.',
        "“You’re a blockhead ,” he read.",
        f"‘{long} it’s a blockhead , isn’t it?’",
        "„Du blockhead !“ las er. »Du blockhead !« las sie.",
        '("You blockhead", he read.)',
        '"One.\n"Two, blockhead.\n"Three," he read.',
    ]
    assert [finds(text, trie) for text in abuse] == [{(0, 0): 1.0}] * len(abuse)
    assert [finds(text, trie) for text in quoted] == [{(0, 0): QUOTED}] * len(quoted)


def test_toxicity_tells_abuse_from_quotation(documents):
    chance = random.Random(8)  # invented documents: some insult, most do not
    words = "river stone cloud bread music paper window garden".split()
    rows = [(i, " ".join(chance.choices(words, k=20)) + " you blockhead" * (i % 4 == 0)) for i in range(200)]
    docs = documents(rows)
    labels = documents([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    model = learn_toxicity(docs, labels)
    abuse, misspelled = model.score("you blockhead"), model.score("you bl0ckhead")
    quoted = model.score('the sign said "you blockhead" in red')
    assert abuse > 0.7 and misspelled > 0.5 and quoted < 0.5 and model.score("") < 0.2
    assert learn_toxicity(docs, labels.limit(0)).score("you blockhead") < 0.5
    assert drop_toxic(docs, labels).count() == 150


def test_every_toxic_word_is_learned(documents):
    bad = " ".join(f"bad{n}" for n in range(2100))  # made-up words
    docs = documents([(i, bad if i < 3 else "good") for i in range(6)])
    model = learn_toxicity(docs, documents([(i, int(i < 3)) for i in range(6)], "doc_id bigint, toxic int"))
    assert len(model.terms) == 2100


def test_toxicity_of_held_out_documents(spark, data_root):
    root = f"{data_root}/sf0.1"
    held = document_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    bad, clean = held.where("toxic = 1"), held.where("toxic = 0")
    assert bad.where("predicted = 1").count() >= 0.75 * bad.count()
    assert clean.where("predicted = 1").count() <= 0.01 * clean.count()
