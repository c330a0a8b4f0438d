"""Distributed ranking against a brute-force window, with one hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from clinigrid.operators.ranking import rank_within_groups


def test_rank_within_groups_matches_row_number(spark):
    # one group holds most rows, spread over many partitions
    rows = [("hot", i % 7, i) for i in range(3000)] + [(f"g{i % 13}", i % 3, i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, a int, b int").repartition(16)
    got = rank_within_groups(df, ["g"], ["a", "b"], "seq")
    w = Window.partitionBy("g").orderBy("a", "b")
    expected = df.withColumn("seq", F.row_number().over(w))
    assert sorted(got.select("g", "a", "b", "seq").collect()) == sorted(expected.collect())


def test_connected_components_against_brute_force(spark):
    from clinigrid.operators.components import connected_components

    # a long chain, a star around a hot node, a cycle and isolated pairs
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("h", f"s{i:03d}") for i in range(200)]
    cycle = [("x1", "x2"), ("x2", "x3"), ("x3", "x1")]
    pairs = [(f"p{i}a", f"p{i}b") for i in range(5)] + [("z", "z")]
    edges = chain + star + cycle + pairs
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in parent}
    assert got == expected


def test_classifier_held_out_accuracy(spark):
    from pyspark.sql import functions as F

    from clinigrid.operators.classifier import maintenance_type_classifier

    # made-up activity phrases: most rows use their type's phrases, some the other type's
    corrective = ["no enciende", "alarma de oclusion", "se cambia sensor", "pantalla sin imagen"]
    preventive = ["mantencion segun pauta", "se limpia y lubrica", "prueba de seguridad electrica", "se calibra"]
    rows = []
    for i in range(1200):
        typed = "MANTENIMIENTO_CORRECTIVO" if i % 3 == 0 else "MANTENIMIENTO_PREVENTIVO"
        own, other = (corrective, preventive) if i % 3 == 0 else (preventive, corrective)
        text = (own if i % 5 else other)[i % 4] + "; " + own[(i // 4) % 4]
        rows.append(("wb", i % 40, i, typed if i % 11 else "SIN_TIPO", text, None))
    log = spark.createDataFrame(rows, "workbook string, sheet_idx long, row_idx long, TIPO string, REPORTE string, "
                                      "DOCUMENTO string")
    out = maintenance_type_classifier(log, (F.col("sheet_idx") % 2) == 0)
    assert out.count() == 1200
    held = out.filter((F.col("sheet_idx") % 2 == 1) & F.col("label").isNotNull())
    accuracy = held.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy >= 0.8
    assert out.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
