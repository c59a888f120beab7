"""Value each sold home from its nearest sold neighbours.

The search runs over distinct places, so a tower with thousands of parcels is searched once.
A place looks at the grid cells around it.  When its neighbours lie within one cell's width, no
nearer one can be further out and the place is settled; the others go on with wider cells.

The first look is made for all places.  Homes are shuffled by tiles of many cells, and each cell gets the
homes around it as one array, from which its places pick theirs, so pairs of homes are never sorted.
Later looks are made for few places, so these go to the homes.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.plans import recipe
from parcelkit.session import source_tag, work_dir
from parcelkit.sources.snapshot import new_version

# Metres in a millionth of a degree of latitude and of longitude.
NORTH, EAST = 0.111, 0.092


PLACE = ["latitude", "longitude"]
# Cells along each side of a tile, and homes for each task of the first look.
TILE, TASK = 8, 50_000


def first_of_each(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows of each place, numbered by ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*PLACE).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def cell(degrees: Column, metres: float, width: float) -> Column:
    return F.floor(degrees * metres / width)


def around(number: Column) -> Column:
    return F.explode(F.sequence(number - 1, number + 1))


def distance(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    up, across = (lat - other_lat) * NORTH, (lon - other_lon) * EAST
    return F.sqrt(up * up + across * across)


def first_look(known: DataFrame, n: int, width: float, reach: float, tasks: int) -> DataFrame:
    """``near`` of every place, from the homes closer than ``reach`` in the cells around it."""
    own_row, own_column = cell(F.col("latitude"), NORTH, width), cell(F.col("longitude"), EAST, width)

    def tile(number: Column) -> Column:
        return F.floor(number / TILE)

    def tiles(number: Column) -> Column:
        return F.explode(F.array_distinct(F.array(tile(number - 1), tile(number + 1))))

    # A home near the border of its tile is seen from the next one too.
    shared = known.withColumn("tile_row", tiles(own_row)).withColumn("tile_column", tiles(own_column))
    row, column = F.col("row"), F.col("column")
    seen = (
        shared.repartition(tasks, "tile_row", "tile_column")
        .withColumn("row", around(own_row)).where(tile(row) == F.col("tile_row"))
        .withColumn("column", around(own_column)).where(tile(column) == F.col("tile_column"))
    )
    is_place = (F.col("rank") == 1) & (row == own_row) & (column == own_column)
    cells = seen.groupBy("tile_row", "tile_column", "row", "column").agg(
        F.collect_list(F.when(is_place, F.struct(*PLACE))).alias("places"),
        F.collect_list(F.struct(*PLACE, "parcelid", "price")).alias("homes"),
    )

    def near(place: Column) -> Column:
        metres = lambda home: distance(place["latitude"], place["longitude"], home["latitude"], home["longitude"])
        measured = F.transform("homes", lambda home: F.struct(metres(home).alias("metres"), home["parcelid"].alias("parcelid"), home["price"].alias("price")))
        return F.slice(F.sort_array(F.filter(measured, lambda home: home["metres"] < reach)), 1, n)

    return cells.select(F.inline(F.transform("places", lambda place: F.struct(
        place["latitude"].alias("latitude"), place["longitude"].alias("longitude"), near(place).alias("near"),
    ))))


def later_look(places: DataFrame, known: DataFrame, n: int, width: float, reach: float) -> DataFrame:
    """As :func:`first_look`, for ``places`` only."""
    row, column = cell(F.col("latitude"), NORTH, width), cell(F.col("longitude"), EAST, width)
    asked = places.withColumn("row", around(row)).withColumn("column", around(column))
    homes = known.select(
        row.alias("row"), column.alias("column"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "parcelid", "price"
    )
    metres = distance(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    pairs = asked.join(homes, ["row", "column"]).select(*PLACE, metres.alias("metres"), "parcelid", "price").where(F.col("metres") < reach)
    return first_of_each(pairs, n, ["metres", "parcelid"]).groupBy(*PLACE).agg(
        F.sort_array(F.collect_list(F.struct("metres", "parcelid", "price"))).alias("near")
    )


def nearest_homes(homes: DataFrame, n: int, root: str) -> DataFrame:
    """``latitude``, ``longitude`` and ``near``: the ``n`` homes nearest to each place, its own included.

    ``near`` holds structs of ``metres``, ``parcelid`` and ``price``, nearest first, then smallest
    ``parcelid``.  The tables of each step are written below ``root``.
    """
    spark = homes.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{new_version()}-{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # Homes at one place are equally far from everywhere, so only the first n of them can be chosen.
    known = written(first_of_each(homes.select("latitude", "longitude", "parcelid", "price"), n, ["parcelid"]), "candidates")
    north, east = F.col("latitude") * NORTH, F.col("longitude") * EAST
    middle = [F.percentile_approx(metres, [0.25, 0.75]) for metres in (north, east)]
    box = known.agg(
        F.count("*").alias("n"), (F.max(north) - F.min(north)).alias("h"), (F.max(east) - F.min(east)).alias("w"),
        F.greatest(*[m[1] - m[0] for m in middle]).alias("middle"),
    ).first()
    if not box["n"]:
        return known.select(*PLACE).withColumn("near", F.array().cast("array<struct<metres:double,parcelid:bigint,price:double>>"))
    extent = max(box["h"], box["w"], 1.0)
    # Where the middle half of the homes lies tells how dense they are; a few far-off ones don't count.
    width = 3 * max(box["middle"], 1.0) / max(1.0, box["n"] ** 0.5)

    settled, places = [], None
    while True:
        # A little less than the width, as cell borders are rounded.  The last look takes in all homes.
        reach = inf if width > extent else 0.999 * width
        if places is None:
            found = first_look(known, n, width, reach, 1 + box["n"] // TASK)
        else:
            found = later_look(places, known, n, width, reach)
        found = written(found, "found")
        if width > extent:
            settled.append(found)
            break
        done = F.size("near") == n
        settled.append(found.where(done))
        places = found.where(~done).select(*PLACE)
        if places.isEmpty():
            break
        # Most of the places left need to look only a little further.
        width *= 2 if len(settled) == 1 else 4
    out = settled[0]
    for more in settled[1:]:
        out = out.unionAll(more)
    return out


def with_others(homes: DataFrame, n: int, root: str) -> DataFrame:
    """``homes`` with ``others``: the ``n`` homes nearest to each, as in :func:`nearest_homes`."""
    others = F.slice(F.filter("near", lambda x: x["parcelid"] != F.col("parcelid")), 1, n)
    return homes.join(nearest_homes(homes, n + 1, root), PLACE).withColumn("others", others).drop("near")


def comparable_homes(clean: DataFrame, root: str, n: int = 5) -> DataFrame:
    """Each home's ``n`` nearest others and the value their median price per square foot gives it.

    Without another home there is no estimate.  Homes without floor area are left out.
    """
    area, value = F.col("calculatedfinishedsquarefeet"), F.col("taxvaluedollarcnt")
    homes = clean.where(area > 0).select("parcelid", "latitude", "longitude", area.alias("area"), value.alias("actual"), (value / area).alias("price"))
    rows = with_others(homes, n, root)
    prices, count = F.sort_array(F.col("others.price")), F.size("others")
    middle = (F.get(prices, F.floor((count - 1) / 2).cast("int")) + F.get(prices, F.floor(count / 2).cast("int"))) / 2
    return rows.select(
        "parcelid", F.col("others.parcelid").alias("comparables"), F.array_max("others.metres").alias("farthest_m"),
        (F.col("area") * middle).alias("estimate"), "actual",
    )


def comparable_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold home valued by its five nearest sold neighbours."""
    root = work_dir(spark, "tables", source_tag(source_dir), "comparables")
    return comparable_homes(recipe.clean_parcels(spark, source_dir), root)
