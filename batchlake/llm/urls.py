"""URL filter: host rules first, then logistic regression on hashed character n-grams.

Everything runs as DataFrame operations: parsing, rules and n-grams are column
expressions, and the model is trained and applied by Spark's own feature hashing and
logistic regression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Made-up host names for training: what a crawl should skip, and ordinary sites.
BLOCKED_HOSTS = """
casino-royal mega-casino casinoclub live-casino-bonus vegas-casino online-casinos slots-777 slotspin lucky-slots
jackpot-city jackpotwin poker-room pokerstar-bonus roulette-live blackjack-vip best-bets bets-online sportsbetting
bet-now betting-tips bookmaker-odds gambling-den win-big winner-prize win-free-prize bingo-bonus lotto-winners
cheap-meds cheap-watches cheap-viagra cheapsoftware pills-store pillshop diet-pills pharmacy-discount no-rx-pharmacy
viagra-online cialis-now weight-loss-miracle steroids-shop replica-watches replica-bags fake-rolex
spam-links spammer-tools spamblast bulk-spam link-farm linkfarm-seo content-farm backlinks-cheap buy-followers
seo-links mass-mailer click-farm adult-cams adultvideos adult-dating sexcams sex-chat xxx-tube xxxmovies x-videos
porn-hd pornstream hot-girls nude-pics escort-service erotic-live webcam-girls hookup-tonight milf-x
free-money free-loans free-iphone freegiftcards free-ringtones free-cracks payday-loans fast-cash quick-loan
easy-money get-rich-quick crypto-doubler bitcoin-profit forex-signals instant-credit debt-relief-now
ads-server adserver ads-network adsclick ad-clicks adbanner popup-ads pop-ads banner-exchange doubleads
tracking-pixel tracker-cdn clicktracker track-visitors user-tracking beacon-stats warez-download crackz keygen-free
torrent-movies serial-keys hacked-accounts phish-login verify-account malware-drop
""".split()
ALLOWED_HOSTS = """
library museum weather gardening cityhall news recipes timetable university history astronomy choir theatre reading
hiking chess cooking languages painting cycling farming tracks photography northern-lights orchard bakery carpentry
pottery knitting sewing embroidery woodwork blacksmith beekeeping birdwatching botany geology physics chemistry
mathematics statistics biology zoology anatomy medicine hospital nursing dentist veterinary kindergarten school
college institute academy laboratory observatory planetarium aquarium archive gazette herald tribune chronicle
courier observer bulletin journal magazine quarterly review essays poetry novels bookshop publisher printing
typography calligraphy drawing sculpture gallery exhibition festival concert orchestra opera ballet cinema radio
television podcast townhall parliament ministry embassy court police firebrigade postoffice railway harbour airport
ferry tramway bicycle motorway bridges tunnels architecture engineering surveying plumbing heating insulation
furniture kitchen garden-centre flower-shop tea-house coffee-roasters cheese-maker vineyard brewery mill-stream
old-town river-walk mountain-hut lake-view forest-school sea-shanty stone-age iron-bridge green-energy solar-panels
wind-power water-board rain-gauge snow-report tide-tables star-charts map-room city-guide travel-notes open-source
free-software freedom freight sheep-farm dairy-farm farmers-market cheapside alphabets betsy-ross adults-learning
addresses adventure roads-agency trackside athletics football rowing swimming sailing climbing skiing fencing
archery judo marathon volunteers charity foundation neighbours parish cathedral monastery synagogue mosque temple
genealogy folklore mythology philosophy ethics law economics accounting insurance pension savings-bank tax-office
winchester windows winter linkoping essex sussex pillow pillars spamalot exeter oxford mexico luxembourg textiles
""".split()
# Both kinds of host get the same places, so that only host names tell them apart.
PLACES = ["http://{}.example.com/en/512", "https://www.{}.example.org/de/88.html", "http://m.{}.example.net/fr/4025",
          "https://blog.{}.example.com/es/archive/", "http://www.{}.example.net/en/about", "https://{}.example.org/"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _grams(column: str, width: int) -> Column:
    """Character n-grams, marked with the column they come from and padded at both ends."""
    text = F.concat(F.lit("^"), F.lower(column), F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - width + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(column[0] + ":"),
                                                  F.substr(text, i, F.lit(width))))


def _with_grams(urls: DataFrame) -> DataFrame:
    grams = [_grams(column, width) for column in ("host", "path") for width in (3, 4)]
    return urls.withColumn("_grams", F.concat(*grams))


def train_url_model(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel:
    """Logistic regression from a small labelled table of (url, blocked 0 or 1)."""
    host, path = host_and_path(F.col("url"))
    rows = _with_grams(labelled.select(host.alias("host"), path.alias("path"),
                                       F.col("blocked").cast("double").alias("label")))
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_hashed", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="_hashed", probabilityCol="_chance", predictionCol="_class",
                           rawPredictionCol="_raw", regParam=0.01, maxIter=30),
    ]).fit(rows.coalesce(1))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: each host name at three places."""
    hosts = spark.range(1).select(F.explode(F.lit(BLOCKED_HOSTS)).alias("name"), F.lit(1).alias("blocked")).union(
        spark.range(1).select(F.explode(F.lit(ALLOWED_HOSTS)), F.lit(0)))
    places = F.filter(F.lit(PLACES), lambda place, k: (k + F.length("name")) % 2 == 0)
    return hosts.select("name", "blocked", F.explode(places).alias("place")).select(
        F.replace("place", F.lit("{}"), F.col("name")).alias("url"), "blocked")


def judge_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel,
               least: float = 0.5) -> DataFrame:
    """Host, path, matching rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` maps "host/path-start" to "allow" or "block". A rule fits its host and all
    subdomains; of several that fit, the longest wins. Other URLs are blocked if the model
    gives that a probability of at least ``least``; it is returned as ``chance``. A null URL, or one without
    ``://``, has an empty host and path. Repeated rows each get a row; other columns are
    not read.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url").select(
        "page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, start = rule.partition("/")
        inside = (F.col("host") == domain) | F.col("host").endswith("." + domain)
        fitting.append(F.when(inside & F.col("path").startswith("/" + start), F.lit(rule)))
    rule = F.coalesce(*fitting, F.lit(None).cast("string"))
    known = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    scored = model.transform(_with_grams(urls)).withColumn("chance", vector_to_array("_chance")[1])
    learned = F.when(F.col("chance") >= least, "block").otherwise("allow")
    return scored.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        (F.coalesce(known[F.col("rule")], learned) if rules else learned).alias("verdict"), "chance")
