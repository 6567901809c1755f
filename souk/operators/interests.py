"""What clients are interested in, by the words that they search: segments of clients, and related words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.session import written

# Words of a request that are paired in one go; a longer request is dealt to several tasks.
BLOCK = 200


def related_words(searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most often searched together with each word: ``word``, ``rank``, ``related_word``, ``requests``.

    ``searches`` has ``request_id`` and ``search_words``.  Case does not matter,
    and a word counts once in a request.  A request's words are cut into blocks,
    and each pair of blocks is a row of its own, so that no task has to make all
    pairs of a long request.  Each pair of words is counted once, for both."""
    words = F.array_sort(F.array_distinct(F.transform("search_words", lambda w: F.lower(w))))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / BLOCK)),
                         lambda i: F.slice("words", (i * BLOCK + 1).cast("int"), BLOCK))
    requests = searches.select(words.alias("words")).where(F.size("words") > 1).select(blocks.alias("blocks"))
    one = requests.where(F.size("blocks") == 1).select(F.get("blocks", F.lit(0)).alias("a"), F.get("blocks", F.lit(0)).alias("b"))
    several = requests.where(F.size("blocks") > 1).select("blocks", F.posexplode("blocks").alias("i", "a")) \
        .select("a", F.explode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("b"))
    tasks = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = one.union(several.repartition(tasks)).select(F.explode("a").alias("word"), "b") \
        .select("word", F.explode("b").alias("related_word")).where("word < related_word")
    counts = pairs.groupBy("word", "related_word").agg(F.count("*").alias("requests"))
    both = counts.union(counts.select("related_word", "word", "requests"))
    best = Window.partitionBy("word").orderBy(F.desc("requests"), "related_word")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("word", "rank", "related_word", "requests")


def _vectors(searches: DataFrame) -> DataFrame:
    """``(client_id, word, weight)``: how often each client searched each word, scaled to length 1."""
    counts = searches.select("client_id", F.explode("search_words").alias("word")).groupBy("client_id", F.lower("word").alias("word")) \
        .agg(F.count("*").alias("n"))
    lengths = counts.groupBy("client_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("length"))
    return counts.join(lengths, "client_id").select("client_id", "word", (F.col("n") / F.col("length")).alias("weight"))


def _nearest(vectors: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """``(client_id, segment, distances)``; all squared, the segment that is nearest and lowest."""
    sizes = centres.agg(*[F.sum(F.col(f"c{i}") * F.col(f"c{i}")).alias(f"s{i}") for i in range(k)]).first()
    near = vectors.join(centres, "word", "left").groupBy("client_id").agg(
        *[F.sum(F.col("weight") * F.coalesce(f"c{i}", F.lit(0.0))).alias(f"p{i}") for i in range(k)])
    distances = F.array(*[F.greatest(1 + F.lit(sizes[i] or 0.0) - 2 * F.col(f"p{i}"), F.lit(0.0)) for i in range(k)])
    return near.select("client_id", distances.alias("distances")).select(
        "client_id", (F.array_position("distances", F.array_min("distances")) - 1).cast("int").alias("segment"), "distances")


def client_segments(searches: DataFrame, k: int = 8, settled: float = 0.995) -> DataFrame:
    """Each client's segment, and the distance from the mean of the segment's clients.

    ``searches`` has ``client_id`` and ``search_words``; case does not matter.  The
    segments begin with the ``k`` words that most clients search.  In each round,
    one join and one aggregate find every client's nearest centre, and another
    pair the new centres.  It ends when at most ``1 - settled`` of the clients
    would change.  A segment that loses all clients gets the one farthest from
    its own centre, so all are used if there are ``k`` different clients."""
    vectors = written(_vectors(searches), "client-vectors")
    top = [row["word"] for row in vectors.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(k).collect()]
    if not top:
        return vectors.select("client_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    centres = vectors.sparkSession.createDataFrame(
        [(word, *(float(i == j) for j in range(k))) for i, word in enumerate(top)], ", ".join(["word string", *(f"c{i} double" for i in range(k))]))
    placed = written(_nearest(vectors, centres, k), "client-segments")
    while True:
        sizes = {row["segment"]: row["n"] for row in placed.groupBy("segment").agg(F.count("*").alias("n")).collect()}
        empty = [i for i in range(k) if i not in sizes]
        if empty:
            moved = _far_clients(vectors, placed, len(empty))
            if moved:
                to = F.create_map(*[F.lit(x) for pair in zip(moved, empty) for x in pair])
                placed = written(placed.withColumn("segment", F.coalesce(F.try_element_at(to, "client_id"), "segment")), "client-segments")
                sizes = {row["segment"]: row["n"] for row in placed.groupBy("segment").agg(F.count("*").alias("n")).collect()}
        centres = written(vectors.join(placed.select("client_id", "segment"), "client_id").groupBy("word").agg(
            *[(F.sum(F.when(F.col("segment") == i, F.col("weight")).otherwise(0.0)) / sizes.get(i, 1)).alias(f"c{i}") for i in range(k)]), "centres")
        then = written(_nearest(vectors, centres, k).withColumnsRenamed({"segment": "then"}), "client-segments")
        # Segments without a client are no alternative: their centre is at zero.
        used = F.array(*[F.get("distances", F.lit(i)) for i in sorted(sizes)])
        judged = placed.select("client_id", "segment").join(then, "client_id").select(
            "client_id", "segment", "distances", F.get("distances", F.col("segment")).alias("own"), F.array_min(used).alias("least"))
        stays = judged.agg(F.avg((F.col("own") <= F.col("least") + 1e-12).cast("double"))).first()[0]
        if stays >= settled:
            return judged.select("client_id", "segment", F.sqrt("own").alias("distance"))
        best = F.array_position("distances", F.col("least")) - 1
        placed = written(judged.select("client_id", F.when(F.col("own") <= F.col("least") + 1e-12, F.col("segment")).otherwise(
            best).cast("int").alias("segment"), "distances"), "client-segments")


def _far_clients(vectors: DataFrame, placed: DataFrame, n: int) -> list[str]:
    """Clients with ``n`` different vectors, the farthest from their segment's centre; none from a segment that they alone fill."""
    said = vectors.groupBy("client_id").agg(F.xxhash64(F.array_sort(F.collect_list(F.struct("word", F.round("weight", 9))))).alias("vector"))
    own = placed.join(said, "client_id").select("client_id", "segment", "vector", F.get("distances", F.col("segment")).alias("own"))
    apart = own.groupBy("vector").agg(F.max(F.struct("own", "client_id", "segment")).alias("far")).select("vector", "far.*")
    last = Window.partitionBy("segment").orderBy("own", "client_id")  # the nearest vector stays
    return [row["client_id"] for row in apart.withColumn("kept", F.row_number().over(last)).where("kept > 1")
            .orderBy(F.desc("own"), "client_id").limit(n).collect()]
