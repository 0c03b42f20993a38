"""Tests for Chinese and Japanese text. All texts, items and insults are synthetic test data."""

import random
from rimeforge.llm.folding import Folded
from rimeforge.llm.jaccard_join import jaccard_join
from rimeforge.llm.toxicity import Lexicon, score_toxicity
from rimeforge.llm.words import Words
from tests.llm.support import column, make_documents_df


def random_ideographs(rng, n):
    return "".join(map(chr, rng.choices(range(0x4E00, 0x5A00), k=n)))


def test_tokenizes_each_ideograph_and_kana_as_a_word():
    texts = ["東𠀀abcの東", "", "東 𠀀, abc の 東"]
    words = Words.of(texts)
    assert words.counts.tolist() == Folded.of(texts).word_counts().tolist() == [5, 0, 5]
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()
    distinct_words = {"東", "𠀀", "abc", "の"}
    assert Folded.of(texts).word_sets() == [distinct_words, set(), distinct_words]


def test_matches_terms_and_exceptions_in_unspaced_text(spark):
    lexicon = Lexicon({"垃圾": 9.0, "idiot": 9.0}, exceptions=["垃圾桶"])
    docs_df = make_documents_df(
        spark, ["你真是垃圾啊", "請放進垃圾桶裏", "你這個1d10t啊"]
    )
    assert column(score_toxicity(docs_df, lexicon), "toxic") == [True, False, True]


def test_texts_differing_by_one_character_are_near_duplicates(spark):
    rng = random.Random(2)
    text = random_ideographs(rng, 400)
    docs_df = make_documents_df(
        spark, [text, f"{text[:200]}東{text[201:]}", random_ideographs(rng, 400)]
    )
    assert column(jaccard_join(docs_df), "class_id") == [0, 0, 2]
