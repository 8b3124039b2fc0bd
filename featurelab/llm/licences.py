"""Licence detection by digests of canonical text.

A text is reduced to what matters for telling licences apart: case, punctuation, line
breaks, titles, copyright lines and spelling variants go. The digest of the whole remaining
text is then looked up among those of known licences. So a changed word makes no match,
and the cost does not depend on how many licences are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.licence_texts import TEXTS, long_texts, notices
from featurelab.llm.tables import keep, small_side

#: Words that count as the same, from the SPDX matching guidelines.
SAME_WORDS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor", "licence": "license",
    "licenced": "licensed", "maximise": "maximize", "modelled": "modeled", "modelling": "modeling", "offence": "offense",
    "optimise": "optimize", "organisation": "organization", "organise": "organize", "owner": "holder", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize", "signalling": "signaling", "sublicence": "sublicense",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}
COPYRIGHT_LINE = r"^\W*(copyright\b.*(\d{4}|\(c\)|©)|(\(c\)|©)|all rights reserved\W*$)"

#: Canonical lines that only name a licence, as above its text.
TITLE = (
    r"^(the )?(((mit|expat|mit no attribution|mit 0|isc|zlib|zlib libpng|0bsd|freebsd|apache|mozilla public|"
    r"((new|modified|revised|simplified|zero clause|[0-4] clause) )?bsd( (zero|[0-4]) clause)?|"
    r"gnu ((lesser|library|affero) )?general public) license|mit no attribution|bsd (zero|[0-4]) clause|"
    r"creative commons legal code|cc0 1 0 universal|(creative commons )?attribution sharealike 4 0 international( public license)?)"
    r"( (mit|mit 0|expat|isc|iscl|zlib|0bsd|bsd [0-4] clause|(new|modified|revised|simplified|freebsd|[0-4] clause)( bsd)?( license)?))?"
    r"( version [0-9 ]+( [a-z]+ \d{4})?)?|version [0-9 ]+ [a-z]+ \d{4}|https? www apache org licenses)$"
)
#: Lines at the start of a text among which titles are looked for.
TITLE_LINES = 8


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without empty and copyright lines."""
    same = F.create_map(*[F.lit(x) for pair in SAME_WORDS.items() for x in pair])
    lines = F.filter(F.split(F.lower(text), r"\r?\n"), lambda x: ~x.rlike(COPYRIGHT_LINE))
    pieces = F.transform(lines, lambda x: F.array_remove(F.split(x, r"[^\p{L}\p{N}]+"), ""))
    joined = F.transform(pieces, lambda p: F.array_join(F.transform(p, lambda w: F.coalesce(F.try_element_at(same, w), w)), " "))
    return F.array_remove(joined, "")


def body(lines: Column) -> Column:
    """The canonical text without the titles it starts with; a text of nothing but titles keeps them."""
    first = F.array_position(F.transform(F.slice(lines, 1, TITLE_LINES), lambda x: x.rlike(TITLE)), F.lit(False)).cast("int")
    return F.array_join(F.slice(lines, F.greatest(first, F.lit(1)), F.greatest(F.size(lines), F.lit(0))), " ")


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in table of licences: licence and text, which is a whole licence or a line that names one."""
    return spark.createDataFrame(TEXTS + long_texts() + notices(), "licence string, text string")


def digests(known: DataFrame) -> DataFrame:
    """(digest, licence) for each known text; of licences with equal texts, the first by name."""
    whole = F.sha2(body(F.col("lines")), 256)
    known = known.select("licence", canonical_lines(F.col("text")).alias("lines"))
    return known.select(whole.alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, licence, notices) for every row.

    ``licence`` is the known licence that the whole text is, or null. ``notices`` lists the
    licences that whole lines of the text name or state. A null text, or one with nothing but
    marks and copyright lines, has a null digest. Rows that repeat an id share their notices.
    """
    table = small_side(keep(digests(known), "licence-digests"))
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines"))
    texts = keep(lines.select(
        "id", F.when(F.size("lines") > 0, F.sha2(body(F.col("lines")), 256)).alias("digest"),
        F.when(F.size("lines") > 0, F.array_distinct(F.transform("lines", lambda x: F.sha2(x, 256)))).alias("lines")), "text-digests")
    notices = (texts.select("id", F.explode("lines").alias("digest")).join(table, "digest")
               .groupBy("id").agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    return (texts.drop("lines").join(table, "digest", "left").join(notices, "id", "left")
            .select(F.col("id").alias(id_col), "digest", "licence",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
