"""Tests for text cleaning, matching, hashing and entity parsing. All texts and malformed bytes are synthetic."""

import re

import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chatterscope.functions import entities, matching
from chatterscope.functions import text as cleaners
from chatterscope.sources import lexicons

TEXT = "value"

# Raw text, then the expected live cleaner, corpus cleaner, strict matcher and lenient matcher outputs (default lexicon).
EXAMPLES = [
    ("The patch is out", "patch", "the patch is out", True, True),
    ("New #malware", "new malware", "new malware", False, True),
    ("Breach, then attack.", "breach attack", "breach then attack", False, True),
    ("dispatch 5%off", "dispatch 5 percentoff", "dispatch 5 percent off", False, True),
    (
        "zero-day tcp/ip",
        "zero hyphen day tcp slash ip",
        "zero hyphen day tcp/ip",
        False,
        False,
    ),
    ("alert https://x.test/Z", "alert slash slash xtest slash z", "alert", True, True),
    ("http://x.test", "http slash slash xtest", "http//xtest", False, False),
    ("https://x.test", "slash slash xtest", "", False, False),
    (
        "theft\ntheft will now",
        "theft theft will now",
        "theft theft will now",
        True,
        True,
    ),
    ("it's it’s", "it’s", "it's it’s", False, False),
    ("", "", "", False, False),
    (None, None, None, False, False),
]

FRAGMENTS = [
    *" \t\n\r\x0b\x00\x1c\x85\xa0 \u3000@#.,!?:%/-_|İΣßé𝐀🔒٣",
    "https",
    "HTTPS",
    "the",
    "a b",
    "c++",
    "x",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=150,
    unique=True,
)
UTF8_EDGE_BYTES = st.sampled_from(b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff")

# Each Hypothesis example runs a Spark job, so batch many values into each one.
few_large_examples = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def evaluate_columns(spark, values, *columns, kind="string"):
    df = spark.createDataFrame([(value,) for value in values], f"{TEXT} {kind}")
    return [tuple(row) for row in df.select(*columns).collect()]


def normalise_text(text, replacements):
    return text.translate(
        str.maketrans(
            {**dict.fromkeys("@#.,!?:"), "\n": " ", "-": " hyphen ", **replacements}
        )
    ).lower()


def test_cleaners_and_matchers_with_default_lexicon(spark):
    lexicon = lexicons.read_lexicon(spark)
    text_col = col(TEXT)
    columns = [
        text_col,
        cleaners.clean_post(text_col, lexicon.stopwords),
        cleaners.clean_corpus_text(text_col),
        matching.names_keyword(text_col, lexicon.keywords),
        matching.contains_keyword(
            cleaners.clean_corpus_text(text_col), lexicon.keywords
        ),
    ]
    assert (
        evaluate_columns(spark, [example[0] for example in EXAMPLES], *columns)
        == EXAMPLES
    )
    assert (len(lexicon.keywords), len(lexicon.stopwords)) == (24, 174)


@few_large_examples
@given(TEXTS)
def test_live_cleaner_matches_python_reference(spark, texts):
    def clean(text):
        tokens = normalise_text(text, {"%": " percent", "/": " slash "}).split(" ")
        words = (re.sub(r"\A[\x00- ]+|[\x00- ]+\Z", "", token) for token in tokens)
        return " ".join(
            word
            for word in words
            if word not in ("", "the") and not word.startswith("https")
        )

    actual = evaluate_columns(
        spark,
        texts,
        cleaners.clean_post(col(TEXT), ["the"]),
        cleaners.tokenize_post(col(TEXT), ["the"]),
    )
    assert actual == [
        (clean(text), re.split(r"[ \t-\r]", clean(text))) for text in texts
    ]


@few_large_examples
@given(TEXTS)
def test_corpus_cleaner_matches_python_reference(spark, texts):
    def clean(text):
        tokens = (token for token in text.split(" ") if "https" not in token)
        stripped = (
            regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", token)
            for token in tokens
        )
        return " ".join(
            word
            for token in stripped
            for word in normalise_text(token, {"%": " percent "}).split(" ")
            if word
        )

    assert evaluate_columns(spark, texts, cleaners.clean_corpus_text(col(TEXT))) == [
        (clean(text),) for text in texts
    ]


@few_large_examples
@given(TEXTS)
def test_matchers_and_hashtags_match_python_reference(spark, texts):
    keywords = ["x", "c++", "a b", "b", "|", "Σ"]
    text_col = col(TEXT)

    def compute_expected(text):
        strict = [
            k
            for k in sorted(keywords)
            if re.search(rf"[ \t-\r]{re.escape(k)}[ \t-\r]", f" {text} ")
        ]
        lenient = [k for k in sorted(keywords) if k.lower() in text]
        tags = [
            tag.lower() for tag in regex.findall(r"(?<![\pL\pN_])#([\pL\pN_]+)", text)
        ]
        return bool(strict), strict, bool(lenient), lenient, tags

    matchers = (
        matching.names_keyword,
        matching.named_keywords,
        matching.contains_keyword,
        matching.contained_keywords,
    )
    actual = evaluate_columns(
        spark,
        texts,
        *(matcher(text_col, keywords) for matcher in matchers),
        entities.hashtag_names(text_col),
    )
    assert actual == [compute_expected(text) for text in texts]


@few_large_examples
@given(
    st.lists(
        st.lists(UTF8_EDGE_BYTES, max_size=6).map(bytes), min_size=200, unique=True
    )
)
def test_decode_utf8_replaces_invalid_bytes_like_python(spark, payloads):
    actual = evaluate_columns(
        spark, payloads, cleaners.decode_utf8(col(TEXT)), kind="binary"
    )
    assert actual == [(payload.decode(errors="replace"),) for payload in payloads]


def test_empty_keyword_list_matches_nothing(spark):
    matchers = (
        matching.names_keyword,
        matching.named_keywords,
        matching.contains_keyword,
        matching.contained_keywords,
    )
    actual = evaluate_columns(
        spark, ["", "x"], *(matcher(col(TEXT), []) for matcher in matchers)
    )
    assert actual == [(False, [], False, [])] * 2


def test_term_buckets_match_mllib_hashing_tf(spark):
    terms = ["security", "alert", "malware", "é", "", "情報", "abc"]
    assert evaluate_columns(spark, terms[:5], cleaners.term_bucket(col(TEXT))) == [
        (134,),
        (483,),
        (69,),
        (306,),
        (372,),
    ]
    hashing_tf = spark._jvm.org.apache.spark.mllib.feature.HashingTF(200)
    expected = [(hashing_tf.indexOf(term),) for term in terms]
    assert (
        evaluate_columns(spark, terms, cleaners.term_bucket(col(TEXT), 200)) == expected
    )


def test_name_lists_round_trip(spark):
    name_lists = [
        [],
        ["a"],
        ["b", "B", "b"],
        ["x, y", "]"],
        [f"name{i}" for i in range(20_000)],
    ]
    formatted_col = entities.format_name_list(col(TEXT))
    parsed = evaluate_columns(
        spark, name_lists, entities.parse_name_list(formatted_col), kind="array<string>"
    )
    assert parsed == [(names,) for names in name_lists]


def test_word_lists_load_from_text_files_without_truncation(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_bytes(b"worm\r\n\n  Supply chain\t\nworm\n")
    assert lexicons.read_lexicon(spark, str(path), str(path)).keywords == (
        "Supply chain",
        "worm",
    )
    with pytest.raises(ValueError, match="at most 1"):
        lexicons.collect_word_list(lexicons.read_lines(spark, str(path)), max_words=1)


def test_supports_large_word_lists_with_duplicates(spark):
    lines = (
        ["malware"] * 6_000
        + [f"word{i}" for i in range(20_000)]
        + [f"a b{n} c" for n in range(50)]
    )
    keywords = lexicons.collect_word_list(
        spark.createDataFrame([(line,) for line in lines], "line_text string")
    )
    texts = ["word19999 and malware", "word20000 a  b7 c", "x a b49 c a b1 cd"]
    assert len(keywords) == 20_051
    actual = evaluate_columns(
        spark, texts, matching.named_keywords(col(TEXT), keywords)
    )
    assert actual == [(["malware", "word19999"],), ([],), (["a b49 c"],)]
