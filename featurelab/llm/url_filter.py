"""URL filtering: listed rules first, and a logistic regression for everything else.

A rule names a host and the start of a path, and covers the host's subdomains.
The longest rule that fits decides. URLs without a rule are judged by a logistic
regression on hashed character n-grams of host and path, trained from a small
table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import keep, small_side
from featurelab.llm.text import bind, lower_ascii

#: Starting point for training: invented addresses of unwanted sites, then of ordinary ones.
UNWANTED_URLS = """
best-casino.example/slots casino-royal.example/play online-casino-bonus.example/ vegas-slots.example/free-spins
poker-win.example/join win-big-jackpot.example/now lucky-jackpot.example/spin free-bets-today.example/odds
sports-bets.example/live betting-tips.example/football bet-and-win.example/bonus cheap-pills.example/order
buy-viagra-online.example/ discount-pills.example/pharmacy diet-pills-now.example/buy online-pharmacy.example/no-prescription
adult-videos.example/hot adult-dating.example/meet xxx-tube.example/watch porn-free.example/videos sexy-cams.example/live
ads-server.example/banner ads-click.example/track click-track.example/redirect popup-ads.example/offer adserver.example/pixel
track-user.example/beacon spam-links.example/ link-farm.example/seo seo-spam.example/backlinks content-farm.example/page
spam-blast.example/mail replica-watches.example/sale fake-rolex.example/cheap payday-loan.example/fast-cash
quick-loan-cash.example/apply make-money-fast.example/ free-iphone-winner.example/claim crypto-doubler.example/invest
casino.example/roulette bets.example/deposit pills.example/cheap adult-fun.example/cams singles-tonight.example/hot ads.example/click
spam.example/offer win.example/prize tracking.example/collect popups.example/ad blackjack.example/bonus mega-slots.example/spin
torrent-cracks.example/download keygen-crack.example/serial free-cracked-games.example/ miracle-weight-loss.example/buy
""".split()
ORDINARY_URLS = """
www.city-library.example/en/catalogue news.example/politics/2021 blog.gardening.example/roses m.weather.example/today
docs.python-notes.example/tutorial www.university.example/research/physics museum.example/exhibitions/history
recipes.example/soup/tomato www.railway.example/timetable forum.woodworking.example/thread/12
health.example/advice/sleep www.government.example/forms/tax school.example/timetable travel.example/italy/rome
science.example/articles/345 www.bakery.example/opening-hours blog.mathematics.example/primes
encyclopedia.example/wiki/Otter m.news.example/sport www.theatre.example/programme hospital.example/departments
www.orchestra.example/concerts/spring farm-museum.example/visit books.example/review/novel
www.architecture.example/bridges music.example/lessons/piano www.cycling.example/routes history.example/en/medieval
blog.travelnotes.example/de/berlin www.chemistry.example/fr/elements linux.example/manual www.restaurant.example/menu
garden-club.example/plants www.sailing.example/routes castle.example/tours blog.knitting.example/patterns
zoo.example/animals birds.example/sightings observatory.example/stars m.cinema.example/today coffee.example/beans
fishing.example/lakes www.geography.example/rivers hiking.example/trails/alps tennis.example/results
blog.cheese.example/fr/brie www.insurance.example/contact furniture.example/tables hotel.example/rooms
airport.example/arrivals market.example/fruit www.psychology.example/journal library.example/es/books
painting.example/oil
""".split()
#: Everyday words of which ordinary host names are made for training, in pairs.
HOST_WORDS = """
anchor apple autumn bakery barn bell birch bread bridge brother canal candle carpenter castle cedar chapel church clay clinic
coast copper corner cotton county dairy dentist doctor engine evening father feather ferry field forest fountain furniture
garden gather glass granite grocer harbour heather heritage hill history house island journal kitchen ladder lantern leather
library linen lumber market meadow mill morning mother mountain museum music north oak ocean office orchard other paper parish
pepper pottery printer quarry railway rather region river saddle salon school science shepherd silver smith south station
stone street summer tailor theatre thatch therapy thimble thistle thorn thread thunder timber together tower town tutor valley
village walnut water weather weaver wheel winter wool worth
""".split()
#: Paths and host prefixes that tell nothing; both kinds of sites are trained with all of them.
PLAIN_PATHS = ["", "en/1", "de/1", "fr/1", "es/1", "news/1", "index.html"]
PREFIXES = ["", "www.", "m.", "blog."]


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path). The host ends at /, ? or #, with A-Z lower-cased; the path ends at ? or #.

    Both are empty for a null or for text without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, rule_verdict): the longest fitting rule for every distinct host and path that has one.

    ``rules`` has host, path and verdict. Each host is looked up under itself and all
    its parent domains, so the number of rules does not matter.
    """
    parents = bind(F.split("host", r"\."), lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p)), lambda i: F.array_join(F.slice(p, i, F.size(p)), ".")))
    listed = small_side(rules.select(F.col("host").alias("domain"), F.col("path").alias("start"),
                                     F.col("verdict").alias("rule_verdict")))
    best = F.max_by(F.struct(F.concat("domain", "start").alias("rule"), "rule_verdict"),
                    F.struct(F.length("domain") + F.length("start"), "domain", "rule_verdict"))
    return (pages.select("host", "path").distinct().withColumn("domain", F.explode(parents))
            .join(listed, "domain").where(F.startswith("path", F.col("start")))
            .groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*"))


def char_grams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All character n-grams of a text with a mark at either end."""
    def of(t):
        return F.flatten(F.array(*[
            F.when(F.length(t) >= n, F.transform(F.sequence(F.lit(1), F.length(t) - (n - 1)),
                                                 lambda i: F.substring(t, i, F.lit(n))))
            .otherwise(F.array().cast("array<string>")) for n in sizes]))
    return bind(F.concat(F.lit("^"), text, F.lit("$")), of)


def _grams() -> Column:
    """n-grams of the host without its public ending, and of the path without numbers."""
    name = F.regexp_replace("host", r"\.[^.]*$", "")
    path = F.regexp_replace("path", r"[0-9]+", "0")
    marked = lambda grams, where: F.transform(grams, lambda g: F.concat(F.lit(where), g))
    return F.concat(marked(char_grams(name), "h:"), marked(char_grams(path), "p:"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: url and label (1 unwanted, 0 ordinary).

    Besides the listed URLs it has their hosts, and hosts made of everyday words, with plain paths and prefixes. These are
    dealt alike to both kinds, so that the model judges by names and telling paths.
    """
    made = [f"{a}{mark}{b}.example" for step, mark in ((7, "-"), (31, "")) for a, b in zip(HOST_WORDS, HOST_WORDS[step:] + HOST_WORDS[:step])]
    rows = []
    for label, urls, more in ((1.0, UNWANTED_URLS, []), (0.0, ORDINARY_URLS, made)):
        hosts = [u.split("/")[0].removeprefix("www.").removeprefix("m.").removeprefix("blog.") for u in urls] + more
        plain = [f"{PREFIXES[(i + j) % len(PREFIXES)]}{h}/{PLAIN_PATHS[(i + 3 * j) % len(PLAIN_PATHS)]}"
                 for i, h in enumerate(hosts) for j in range(len(PREFIXES))]
        rows += [(f"https://{u}", label) for u in urls + plain]
    return spark.createDataFrame(rows, "url string, label double")


def fit_url_model(labelled: DataFrame, buckets: int = 1 << 16) -> PipelineModel:
    """Fit the regression on labelled URLs (columns url and label). Both labels weigh the same, however many rows they have."""
    host, path = split_url(F.col("url"))
    rows = labelled.select("label", host.alias("host"), path.alias("path")).withColumn("grams", _grams())
    share = F.avg("label").over(Window.partitionBy())  # the labelled table is small
    rows = keep(rows.coalesce(1).withColumn("weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share))), "labelled-urls")
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(weightCol="weight", regParam=0.01, standardization=False, maxIter=50),
    ]).fit(rows)


def judge_urls(pages: DataFrame, rules: DataFrame, model: PipelineModel, url_col: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and p_unwanted to every row of ``pages``.

    ``rule`` is the host and path of the rule that decided, else null. A null url, or
    one without ``://``, has an empty host and path; it fits no rule and is allowed,
    as nothing speaks against it. Rows stay whole, repeated ones included. Columns of
    ``pages`` that carry one of the result's names are replaced.
    """
    host, path = split_url(F.col(url_col))
    parts = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict", "p_unwanted")
    distinct = keep(parts.select("host", "path").distinct(), "urls")
    scored = model.transform(distinct.withColumn("grams", _grams())).select(
        "host", "path", vector_to_array("probability")[1].alias("p_unwanted"))
    judged = (scored.join(match_rules(distinct, rules), ["host", "path"], "left")
              .withColumn("by_model", F.when((F.col("host") != "") & (F.col("p_unwanted") >= 0.5), "block")
                          .otherwise("allow"))
              .select("host", "path", "rule", F.coalesce("rule_verdict", "by_model").alias("verdict"), "p_unwanted"))
    return parts.join(judged, ["host", "path"])
