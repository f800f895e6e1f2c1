import random

from quarry.llm.languages import PIECE, Parser, guess_languages, language_samples
from tests.llm.rows import table


def plain_phrases(text, sample):
    count, start = 0, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in sample:
            count, start = count + 1, end - 1
    return count


def test_phrases_are_the_longest_matches():
    rnd = random.Random(1)
    samples = {n: "".join(rnd.choices(letters + " ", k=300)) for n, letters in (("x", "abcd"), ("y", "cdefé"))}
    samples = {n: " ".join(s.split()) for n, s in samples.items()}
    parser = Parser(samples)
    texts = [" ".join("".join(rnd.choices("abcdef é", k=rnd.randint(0, PIECE - 1))).split()) for _ in range(50)]
    got, _ = parser.phrases(texts)
    for text, counts in zip(texts, got.tolist()):
        # A letter outside a sample is a phrase of its own.
        assert len(counts) == 2
        for name, count in zip(parser.languages, counts):
            if set(text) <= set(samples[name]):
                assert count == plain_phrases(text, samples[name])


def invented(rnd, syllables):
    return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(rnd.randint(5, 200)))


def test_held_out_accuracy_and_odd_rows(spark):
    rnd = random.Random(2)
    sets = {"x": ["the", "ing", "er", "on"], "y": ["sch", "ung", "er", "ein"], "z": ["ción", "que", "er", "os"]}
    rows = [(i, lang, invented(rnd, sets[lang])) for i in range(300) for lang in [rnd.choice("xyz")]]
    odd = [(900, "x", None), (901, None, "12 3?"), (902, "y", ""), (903, None, "字"), (904, "x", "the" * 50_000)]
    docs = table(spark, rows + odd, "doc_id long, lang string, text string")
    samples = language_samples(docs.where("doc_id < 200"))
    assert set(samples) == set("xyz")
    got = {r.doc_id: (r.language, r.score) for r in guess_languages(docs, samples, ["doc_id"]).collect()}
    assert all(got[i][0] == lang for i, lang, _ in rows if i >= 200)
    assert got[900] == got[901] == got[902] == ("und", 0.0) and got[904][0] == "x"
    assert all(0 <= score <= 1 for _, score in got.values())
    assert {r.language for r in guess_languages(docs, {}, ["doc_id"]).collect()} == {"und"}


def test_copies_do_not_crowd_out_other_texts(spark):
    rows = [("x", "copied text")] * 20_000 + [("x", f"text {i}") for i in range(30)] + [("y", "other")] * 3
    samples = language_samples(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(samples["x"].split("\n")[1:]) == sorted(["copied text"] + [f"text {i}" for i in range(30)])
    assert samples["y"] == "\nother"


def test_letters_of_large_scripts_stay_distinct():
    rnd = random.Random(3)
    # Invented text: the languages differ only in which ideographs they use; the others fill the low code points.
    letters = {"a": [chr(c) for c in range(0x4E00, 0x5200)], "b": [chr(c) for c in range(0x6000, 0x6400)],
               "low": [chr(c) for c in range(0xC0, 0x530) if chr(c).isalpha() and chr(c).lower() == chr(c)]}
    texts = {name: ["".join(rnd.choices(own, k=300)) for _ in range(30)] for name, own in letters.items()}
    parser = Parser({name: " ".join(made[:20]) for name, made in texts.items()})
    for name, made in texts.items():
        assert parser.guess(made[20:])[0] == [name] * 10
