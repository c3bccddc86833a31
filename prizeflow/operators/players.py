"""Users across logs: their current profile, what they did, whom they collect with, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.values import cents, cents_or_zero, day_text, local_time, money, number, present
from .components import components

PROFILE_FIELDS = {
    "phone": "phone", "birth_year": "birth_year", "sex": "sex", "nick_name": "nick_name", "province": "now_province", "city": "now_city",
}
_NEWEST = "struct<at: timestamp_ntz, logid: string, value: string>"
PROFILE_STATE = "ecode string, open_id string, " + ", ".join(f"{c} {_NEWEST}" for c in PROFILE_FIELDS) + ", first_at timestamp_ntz, last_at timestamp_ntz"


def profile_states(users: DataFrame) -> DataFrame:
    """User-log rows as mergeable profiles: each field with the time and log id of the line that has it."""
    at = local_time("log_time")
    newest = lambda c: F.when(present(c), F.struct(at.alias("at"), F.col("logid"), F.col(c).alias("value")))
    rows = users.where(present("open_id")).select("ecode", "open_id", *(newest(c).alias(name) for name, c in PROFILE_FIELDS.items()), at.alias("first_at"), at.alias("last_at"))
    return merged_profiles(rows)


def merged_profiles(states: DataFrame) -> DataFrame:
    """One profile for each tenant and user: of every field the newest value, whichever line it is from."""
    newest = (F.max(c).alias(c) for c in PROFILE_FIELDS)
    return states.groupBy("ecode", "open_id").agg(*newest, F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def profiles(states: DataFrame) -> DataFrame:
    return states.select(
        "ecode", "open_id", *(F.col(f"{c}.value").alias(c) for c in PROFILE_FIELDS), day_text("first_at").alias("first_day"), day_text("last_at").alias("last_day")
    )


def consumer_profiles(prizes: DataFrame, scans: DataFrame, points: DataFrame, users: DataFrame, first_sex: DataFrame) -> DataFrame:
    """What each user did at each tenant, from four logs.

    Each log counts by a key of its own: scans by log id, draws, wins and redemptions by order, points by line. All
    become rows of one table, which is first brought down to one row for each key and then to one for each user, so
    repeated lines change nothing and no log is joined with another. ``points`` has the column ``line`` besides its fields.
    """
    none = F.lit(None).cast("decimal(28,8)")
    status, nothing = number("is_status"), F.lit("")
    kind = F.when(status == 0, "draw").when(status == 1, "win").when(status == 2, "redemption").otherwise("seen")
    cash = F.when((status == 2) & number("prize_type").isin(2, 6), cents_or_zero("prize_amount"))
    rows = (
        prizes.select("ecode", "open_id", kind.alias("kind"), F.when(kind != "seen", F.col("prize_order_id")).otherwise(nothing).alias("key"), cash.alias("amount"))
        .union(scans.select("ecode", "open_id", F.lit("scan"), "logid", none))
        .union(points.select("ecode", F.col("openid"), F.lit("points"), F.md5("line"), cents("score")))
        .union(users.select("ecode", "open_id", F.lit("seen"), nothing, none))
        .where(present("open_id"))
    )
    once = rows.groupBy("ecode", "open_id", "kind", "key").agg(F.max("amount").alias("amount"))
    count = lambda name: F.count_if(F.col("kind") == name).cast("bigint")
    total = lambda name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("amount"))), F.lit(0).cast("decimal(38,8)"))
    found = once.groupBy("ecode", "open_id").agg(
        count("scan").alias("scans"), count("draw").alias("draws"), count("win").alias("wins"), count("redemption").alias("redemptions"),
        money(total("redemption")).alias("cash"), total("points").cast("double").alias("points"),
    )
    return found.join(first_sex.select("open_id", F.col("first_sex").alias("sex")), "open_id", "left").select(*found.columns, "sex")


def account_rings(users: DataFrame) -> DataFrame:
    """Groups accounts that share a phone or a payee's account, directly or through others.

    Phones and accounts are nodes of one graph, and a line links its account with both, so a phone
    that very many accounts share gives as many links and not their pairs.
    """
    users = users.where(present("open_id"))
    account = lambda c: F.concat(F.lit("a"), F.col(c))
    links = users.select(account("open_id").alias("a"), F.explode(F.array(
        F.when(present("phone"), F.concat(F.lit("p"), F.col("phone"))), F.when(present("pay_open_id"), account("pay_open_id")),
    )).alias("b")).where("b IS NOT NULL")
    reached = components(links.distinct(), "a", "b")
    accounts = users.select("open_id", account("open_id").alias("node")).distinct().join(reached, "node", "left")
    accounts = accounts.select("open_id", F.coalesce("component", "node").alias("component"))
    rings = accounts.groupBy("component").agg(F.min("open_id").alias("ring_id"), F.count("*").alias("ring_size"))
    return accounts.join(rings, "component").select("open_id", "ring_id", "ring_size")


def player_retention(prizes: DataFrame) -> DataFrame:
    """How many of each week's new players draw again in later weeks, by tenant; weeks begin on Monday."""
    day = F.to_date(local_time("create_time"))
    draws = prizes.where((number("is_status") == 0) & present("open_id")).select("ecode", "open_id", F.date_sub(day, F.weekday(day)).alias("week"))
    players = draws.where("week IS NOT NULL").groupBy("ecode", "open_id").agg(F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))
    active = players.select("ecode", "cohort", F.explode("weeks").alias("week"))
    counts = active.groupBy("ecode", "cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_later")).agg(F.count("*").alias("players"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("players"))).over(Window.partitionBy("ecode", "cohort"))
    return counts.select(
        "ecode", F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"), "weeks_later", "players", size.alias("cohort_size"), (F.col("players") / size).alias("retention")
    )


def scan_to_draw(prizes: DataFrame, scans: DataFrame) -> DataFrame:
    """The latest scan by the same player at or before each draw, and the seconds between them.

    Scans and draws are put in order within a player's day. What the days before give is looked up in a table of one row for
    each player and day, so a player with very many rows is spread over as many tasks as there are days.
    """
    user = ["ecode", "open_id"]
    scan = F.struct(local_time("scan_time").alias("at"), F.col("logid"))
    draws = (
        prizes.where((number("is_status") == 0) & present("open_id")).withColumn("at", local_time("create_time")).where("at IS NOT NULL")
        .groupBy(*user, "prize_order_id").agg(F.min("at").alias("at"))
    )
    scans = scans.where(present("open_id")).select(*user, scan.alias("scan")).where("scan.at IS NOT NULL").distinct()
    rows = draws.unionByName(scans.withColumn("at", F.col("scan.at")), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy(*user, "day").orderBy("at", F.col("scan").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_day = rows.withColumn("latest", F.max("scan").over(so_far)).where("scan IS NULL")
    earlier = Window.partitionBy(*user).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*user, "day").agg(F.max("scan").alias("last")).select(*user, "day", F.max("last").over(earlier).alias("earlier"))
    found = in_day.join(days, [*user, "day"]).withColumn("scan", F.coalesce("latest", "earlier"))
    return found.select(
        "ecode", "prize_order_id", "open_id", F.col("scan.logid").alias("scan_logid"), (F.timestamp_diff("MICROSECOND", F.col("scan.at"), F.col("at")) / 1e6).alias("wait_s")
    )


def product_affinity(prizes: DataFrame) -> DataFrame:
    """Pairs of products that the same players drew on, with the lift over chance, by tenant.

    Players with the same products are counted together before their pairs are made.
    """
    draws = prizes.where((number("is_status") == 0) & present("open_id") & present("product_id"))
    players = draws.groupBy("ecode", "open_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    baskets = players.groupBy("ecode", "products").agg(F.count("*").alias("n"))
    tenants = baskets.groupBy("ecode").agg(F.sum("n").alias("players"))
    single = baskets.select("ecode", F.explode("products").alias("product"), "n").groupBy("ecode", "product").agg(F.sum("n").alias("n"))
    first = baskets.select("ecode", "n", "products", F.posexplode("products").alias("at", "product_a"))
    pairs = first.select("ecode", "n", "product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
    pairs = pairs.groupBy("ecode", "product_a", "product_b").agg(F.sum("n").alias("players_both"))
    for side in "ab":
        pairs = pairs.join(single.toDF("ecode", f"product_{side}", f"players_{side}"), ["ecode", f"product_{side}"])
    lift = F.col("players_both").cast("double") * F.col("players") / (F.col("players_a").cast("double") * F.col("players_b"))
    return pairs.join(tenants, "ecode").select("ecode", "product_a", "product_b", "players_a", "players_b", "players_both", lift.alias("lift"))


def open_prizes(prizes: DataFrame) -> DataFrame:
    """Prizes and cash won but not yet redeemed at the end of each day on which any were won or redeemed, by tenant.

    Each prize gives one change when it is won and one when it is redeemed. They are summed for each day first, and the balance runs over days.
    """
    status, cash = number("is_status"), F.when(number("prize_type").isin(2, 6), cents_or_zero("prize_amount"))
    found = prizes.where(status.isin(1, 2)).groupBy("ecode", "prize_order_id").agg(
        F.to_date(F.min(local_time("accept_time"))).alias("won"), F.to_date(F.min(F.when(status == 2, local_time("get_time")))).alias("got"),
        F.max(status).alias("status"), F.coalesce(F.max(cash), F.lit(0).cast("decimal(28,8)")).alias("cash"),
    ).where("won IS NOT NULL")
    change = lambda day, by: F.struct(day.alias("day"), F.lit(by).alias("by"))
    redeemed = F.when(F.col("status") == 2, change(F.greatest("won", "got"), -1))
    changes = found.select("ecode", "cash", F.explode(F.array(change(F.col("won"), 1), redeemed)).alias("x")).where("x IS NOT NULL").select("ecode", "cash", "x.*")
    days = changes.groupBy("ecode", "day").agg(
        F.count_if(F.col("by") == 1).alias("won"), F.count_if(F.col("by") == -1).alias("redeemed"), F.sum(F.when(F.col("by") == 1, F.col("cash")).otherwise(-F.col("cash"))).alias("cash")
    )
    so_far = Window.partitionBy("ecode").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "ecode", day_text(F.col("day")).alias("day"), "won", "redeemed", F.sum(F.col("won") - F.col("redeemed")).over(so_far).alias("open_prizes"), money(F.sum("cash").over(so_far)).alias("open_cash")
    )
