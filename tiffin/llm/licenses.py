"""Find licence statements in texts with ordered signature rules, in Spark SQL only.

Each licence is described once, by the word that must be present, its name as
a regular expression and its short identifier. Three rules follow from each:
a machine-readable tag, a statement ("licensed under ..."), and the bare name.
A document is searched only with the rules whose keyword it holds. A match
that lies within another match of the same or a stronger rule is dropped, so
"GNU Lesser General Public License v3" is not also reported by weaker rules.

All of it is row-wise: no shuffle, no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases always reported, wherever their words stand in a row.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label | keyword in lower case | name (a blank stands for any run of blanks, commas, hyphens or underscores)
LICENCES = r"""
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?: v(?:ersion)? ?3(?:\.0)?)?
agpl-3.0 | agpl | agpl(?: ?v?3(?:\.0)?)?(?: only| or later)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[cs]e v(?:ersion)? ?2\.1
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[cs]e v(?:ersion)? ?3(?:\.0)?
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl-2.0 | library general | (?:gnu )?library general public licen[cs]e
lgpl-2.1 | lgpl | lgpl ?v?2\.1(?: only| or later)?
lgpl-3.0 | lgpl | lgpl ?v?3(?:\.0)?(?: only| or later)?
gpl-2.0 | general public | (?:gnu )?general public licen[cs]e v(?:ersion)? ?2(?:\.0)?
gpl-3.0 | general public | (?:gnu )?general public licen[cs]e v(?:ersion)? ?3(?:\.0)?
gpl-2.0 | gpl | gpl ?v?2(?:\.0)?(?: only| or later)?
gpl-3.0 | gpl | gpl ?v?3(?:\.0)?(?: only| or later)?
gfdl-1.3 | free documentation | (?:gnu )?free documentation licen[cs]e(?: v(?:ersion)? ?1\.[123])?
apache-1.1 | apache | apache(?: software)? licen[cs]e v(?:ersion)? ?1\.1
apache-2.0 | apache | apache(?: software)? licen[cs]e v(?:ersion)? ?2(?:\.0)?
apache-2.0 | apache | apache ?2\.0
mit-0 | no attribution | mit no attribution(?: licen[cs]e)?
mit | expat | expat licen[cs]e
mit | free of charge | permission is hereby granted free of charge to any person obtaining a copy
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:(?:new|modified|revised) bsd|bsd 3 clause)(?: licen[cs]e)?
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause)(?: licen[cs]e)?
bsd-0-clause | bsd | (?:zero clause bsd|bsd zero clause|0bsd)(?: licen[cs]e)?
bsd | bsd | bsd(?: style)? licen[cs]e
bsd | redistribution | redistribution and use in source and binary forms with or without modification
isc | isc | isc licen[cs]e
mpl-1.1 | mozilla | mozilla public licen[cs]e v(?:ersion)? ?1\.1
mpl-2.0 | mozilla | mozilla public licen[cs]e(?: v(?:ersion)? ?2\.0)?
mpl-2.0 | mpl | mpl ?2\.0
epl-1.0 | eclipse | eclipse public licen[cs]e(?: v(?:ersion)?)? ?1\.0
epl-2.0 | eclipse | eclipse public licen[cs]e(?: v(?:ersion)?)? ?2\.0
edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: v(?:ersion)? ?1\.0)?
cddl-1.0 | common development | common development and distribution licen[cs]e(?: v(?:ersion)? ?1\.0)?
cpl-1.0 | common public | common public licen[cs]e(?: v(?:ersion)? ?1\.0)?
eupl-1.2 | european union | european union public licen[cs]e(?: v(?:ersion)? ?1\.[12])?
artistic-1.0 | artistic | artistic licen[cs]e 1\.0
artistic-2.0 | artistic | artistic licen[cs]e(?: 2\.0)?
bsl-1.0 | boost | boost software licen[cs]e(?: v(?:ersion)? ?1\.0)?
busl-1.1 | business source | business source licen[cs]e(?: 1\.1)?
sspl-1.0 | server side | server side public licen[cs]e(?: v(?:ersion)? ?1)?
elastic-2.0 | elastic | elastic licen[cs]e(?: 2\.0)?
unlicense | unlicense | (?:the )?unlicense
wtfpl | what the | do what the \w+ you want to public licen[cs]e
zlib | zlib | zlib(?:/libpng| libpng)? licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
python-2.0 | python | python(?: software foundation)? licen[cs]e(?: v(?:ersion)? ?2)?
php-3.01 | php | php licen[cs]e(?: v(?:ersion)? ?3\.01)?
ruby | ruby | ruby licen[cs]e
openssl | openssl | openssl licen[cs]e
x11 | x11 | x11 licen[cs]e
ncsa | ncsa | (?:university of illinois/)?ncsa open source licen[cs]e
afl-3.0 | academic free | academic free licen[cs]e(?: v(?:ersion)?\.? ?3\.0)?
osl-3.0 | open software | open software licen[cs]e(?: v(?:ersion)?\.? ?3\.0)?
ms-pl | microsoft public | microsoft public licen[cs]e
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e
qpl-1.0 | q public | q public licen[cs]e(?: 1\.0)?
ofl-1.1 | open font | (?:sil )?open font licen[cs]e(?: v(?:ersion)? ?1\.[01])?
odbl-1.0 | open database | open database licen[cs]e(?: v?1\.0)?
odc-by-1.0 | open data commons attribution | open data commons attribution licen[cs]e
pddl-1.0 | public domain dedication | (?:open data commons )?public domain dedication and licen[cs]e
cdla-permissive | community data | community data licen[cs]e agreement permissive(?: v(?:ersion)? ?[12]\.0)?
cdla-sharing | community data | community data licen[cs]e agreement sharing(?: v(?:ersion)? ?1\.0)?
cc0-1.0 | cc0 | cc0(?: ?1\.0)?(?: universal)?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s?
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by | creative commons | creative commons attribution
cc-by-nc-nd | cc | cc by nc nd(?: ?[1-4]\.[05])?
cc-by-nc-sa | cc | cc by nc sa(?: ?[1-4]\.[05])?
cc-by-nc | cc | cc by nc(?: ?[1-4]\.[05])?
cc-by-nd | cc | cc by nd(?: ?[1-4]\.[05])?
cc-by-sa | cc | cc by sa(?: ?[1-4]\.[05])?
cc-by-4.0 | cc | cc by ?4\.0
cc-by-3.0 | cc | cc by ?3\.0
public-domain | public domain | (?:released|dedicated|placed|is) (?:in|into|to) the public domain
proprietary | all rights | all rights reserved
"""

# One of these words or parts of words stands in every text that any rule or base phrase can match.
HINTS = ("licen", "spdx", "gpl", "cc", "domain", "rights", "bsd", "apache", "mpl", "attribution", "permission",
         "redistribution", "creative")

# Rule strengths: a stronger rule (lower number) suppresses weaker ones inside it.
TAG, STATEMENT, NAME = 1, 2, 3
CONFIDENCE = {TAG: 1.0, STATEMENT: 0.9, NAME: 0.7}
SPACE = r"[\s,_-]+"


def signature_rules() -> list[tuple[str, str, int, str]]:
    """(label, keyword, strength, pattern) of every rule, strongest first."""
    rows = [[part.strip() for part in line.split(" | ")] for line in LICENCES.strip().splitlines()]
    rules = []
    for label in dict.fromkeys(row[0] for row in rows):
        identifier = label.replace(".", r"\.")
        rules.append((label, "spdx", TAG, rf"(?i)spdx-license-identifier:\s*{identifier}(?:-only|-or-later)?(?![\w.-])"))
    for label, keyword, name in rows:
        name = name.replace(" ?", r"[\s_-]*").replace(" ", SPACE)
        said = (r"(?i)\b(?:licen[cs]ed|released|distributed|published|available|provided)\s+under\s+"
                r"(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+|an?\s+)?")
        rules.append((label, keyword, STATEMENT, rf"{said}{name}(?!\w)"))
        rules.append((label, keyword, NAME, rf"(?i)(?<!\w){name}(?!\w)"))
    return sorted(rules, key=lambda rule: rule[2])


def base_pattern(phrases: list[str]) -> str:
    """The phrases as whole words in a row, ASCII letters in either case."""
    spelled = "|".join(GAP.join(phrase.split()) for phrase in phrases)
    return f"(?i)(?<!{WORD})(?:{spelled})(?!{WORD})"


def _lower(text: Column) -> Column:
    """A-Z in lower case; other characters may change too, so use it only to find ASCII keywords."""
    return F.lower(text)


def _word_count(text: Column) -> Column:
    # Splitting at the gaps is several times faster than matching the words.
    return F.size(F.array_remove(F.split(text, GAP, -1), "")).cast("long")


def _rules_literal() -> Column:
    """The rules as one constant array of structs."""
    return F.array(*[F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                              F.lit(strength).alias("strength"), F.lit(pattern).alias("pattern"))
                     for label, keyword, strength, pattern in signature_rules()])


def _relevant_rules(lowered: Column) -> Column:
    """The rules whose keyword the text holds, with any separator that names allow between its words."""
    # As the element of an array, the text is brought into this form once and not for every rule.
    plain = F.array(F.regexp_replace(lowered, SPACE, " "))
    return F.transform(plain, lambda body: F.filter(_rules_literal(), lambda rule: body.contains(rule["keyword"])))[0]


def _spans(text: Column, rule: Column) -> Column:
    """Every match of one rule as (start, -end, strength, label), from the lengths
    of what lies between matches and of the matches."""
    between = F.transform(F.split(text, rule["pattern"], -1), lambda part: F.length(part))
    matched = F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda part: F.length(part))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,back:int,strength:int,label:string>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + pair["size"]
        span = F.struct(start.alias("start"), (-end).alias("back"), rule["strength"].alias("strength"),
                        rule["label"].alias("label"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.arrays_zip(between.alias("gap"), matched.alias("size"))
    return F.aggregate(F.filter(pairs, lambda pair: pair["size"].isNotNull()), first, step,
                       lambda state: state["spans"])


def _surviving(spans: Column) -> Column:
    """Labels and strongest rule of the matches that lie in no other match of
    the same or a stronger rule: spans are read by start, longest first, with the
    furthest end seen so far for each strength."""
    first = F.struct(F.lit(0).alias("tag"), F.lit(0).alias("statement"), F.lit(0).alias("name"),
                     F.lit(9).alias("best"), F.array().cast("array<string>").alias("labels"))

    def step(state: Column, span: Column) -> Column:
        end, strength = -span["back"], span["strength"]
        reach = (F.when(strength == TAG, state["tag"])
                 .when(strength == STATEMENT, F.greatest(state["tag"], state["statement"]))
                 .otherwise(F.greatest(state["tag"], state["statement"], state["name"])))
        kept = end > reach
        return F.struct(
            F.when(strength == TAG, F.greatest(state["tag"], end)).otherwise(state["tag"]).alias("tag"),
            F.when(strength == STATEMENT, F.greatest(state["statement"], end)).otherwise(state["statement"]).alias("statement"),
            F.when(strength == NAME, F.greatest(state["name"], end)).otherwise(state["name"]).alias("name"),
            F.when(kept, F.least(state["best"], strength)).otherwise(state["best"]).alias("best"),
            F.when(kept, F.array_union(state["labels"], F.array(span["label"]))).otherwise(state["labels"]).alias("labels"))

    return F.aggregate(F.array_sort(spans), first, step)


def scan_licenses(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licence findings for every document, one row per input row.

    Returns the key, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (word numbers where the first and last such
    place start; null without any), ``base_labels`` and ``labels`` (distinct,
    sorted, comma-joined; the latter with the signature rules' own) and
    ``score`` (1 for a tag or a base phrase, less for weaker evidence, 0 for none).
    A null text counts as empty; repeated keys give repeated rows.
    """
    base = F.lit(base_pattern(list(BASE_PHRASES)))
    body = F.coalesce(F.col(text), F.lit(""))
    narrow = documents.select(F.col(key), body.alias("body"))
    lowered = _lower(F.col("body"))
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | lowered.contains(hint)
    found = narrow.withColumn("hinted", hinted)
    none = F.array().cast("array<struct<start:int,back:int,strength:int,label:string>>")
    spans = F.when(F.col("hinted"),
                   F.flatten(F.transform(_relevant_rules(lowered), lambda rule: _spans(F.col("body"), rule)))).otherwise(none)
    places = F.when(F.col("hinted"), F.regexp_extract_all(F.col("body"), base, F.lit(0))).otherwise(
        F.array().cast("array<string>"))
    counted = found.select(
        key, "body", _word_count(F.col("body")).alias("n_words"), places.alias("places"), _surviving(spans).alias("rules"))
    around = F.split(F.col("body"), base, -1)
    some = F.size("places") > 0
    last_words = _word_count(F.element_at("places", -1)) + _word_count(F.element_at(around, -1))
    base_labels = F.array_compact(F.array(*[
        F.when(F.array_join("places", "\n").rlike(base_pattern([phrase])), F.lit(label))
        for phrase, label in BASE_PHRASES.items()]))
    confidence = F.lit(0.0)
    for strength, value in CONFIDENCE.items():
        confidence = F.when(F.col("rules.best") == strength, F.lit(value)).otherwise(confidence)
    return counted.select(
        key, "n_words", F.size("places").cast("long").alias("n_base"),
        F.when(some, _word_count(F.element_at(around, 1))).alias("first_word"),
        F.when(some, F.col("n_words") - last_words).alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.col("rules.labels"))), ",").alias("labels"),
        F.when(some, F.lit(1.0)).otherwise(confidence).alias("score"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence findings for the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
