"""Overdue advances over made-up documents that arrive late, in any order and across restarts."""

import datetime as dt
from decimal import Decimal

from ledgerlake.sources.tables import CONSIGNACION, LEGALIZACION
from ledgerlake.streaming.overdue import close_day, read_overdue, start_overdue_stream


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


class Desk:
    """Folders that documents and closing marks arrive in, and a stream that is started anew each time."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.deliver([], [])
        close_day(spark, f"{root}/marks", day(-1))

    def deliver(self, advances, reports):
        for name, schema, rows in (("advances", CONSIGNACION, advances), ("reports", LEGALIZACION, reports)):
            given = [dict(zip(("codigo", "empleado", "fecha", "estado"), row, strict=True), valor=Decimal(5)) for row in rows]
            filled = self.spark.createDataFrame([tuple(g.get(f) for f in schema.names) for g in given], schema)
            filled.write.mode("append").parquet(f"{self.root}/{name}")

    def overdue(self, closed=None):
        if closed:
            close_day(self.spark, f"{self.root}/marks", closed)
        streams = [self.spark.readStream.schema(schema).parquet(f"{self.root}/{name}")
                   for name, schema in (("advances", CONSIGNACION), ("reports", LEGALIZACION))]
        paths = [f"{self.root}/{name}" for name in ("marks", "out", "state")]
        start_overdue_stream(*streams, *paths, days=10, available_now=True).awaitTermination()
        return sorted(r.codigo for r in read_overdue(self.spark, f"{self.root}/out").collect())


def test_advances_are_reported_once_and_only_after_their_deadline(spark, scratch_dir):
    desk = Desk(spark, scratch_dir)
    posted, pending = " contabilizado", "PENDIENTE"
    desk.deliver([(1, "7", day(0), posted), (2, "7", day(20), posted), (3, None, day(0), posted), (4, "8", day(0), pending), (5, "8", None, posted)],
                 [(90, "7", day(11), posted), (91, None, day(5), posted), (92, "8", None, posted)])
    assert desk.overdue() == []  # nothing is closed, though later documents are there
    assert desk.overdue(day(9)) == []
    assert desk.overdue(day(10)) == [1, 3]
    desk.deliver([(6, "9", day(15), posted), (7, "9", day(26), posted)], [(93, "7", day(30), pending), (94, "9", day(15), posted)])
    assert desk.overdue() == [1, 3]
    assert desk.overdue(day(60)) == [1, 3, 7]
    assert desk.overdue(day(61)) == [1, 3, 7]


def test_reports_may_arrive_before_their_advances(spark, scratch_dir):
    desk = Desk(spark, scratch_dir)
    desk.deliver([], [(90, "7", day(5), None), (91, "7", day(300), None)])
    assert desk.overdue() == []
    desk.deliver([(1, "7", day(0), "CONTABILIZADO"), (2, "7", day(6), "CONTABILIZADO"), (3, "7", day(290), "CONTABILIZADO")], [])
    assert desk.overdue(day(400)) == [2]


def test_many_reports_of_one_day_count_as_one(spark, scratch_dir):
    desk = Desk(spark, scratch_dir)
    desk.deliver([(1, "7", day(0), "CONTABILIZADO")], [(n, "7", day(5), None) for n in range(100, 160)])
    streams = [spark.readStream.schema(schema).parquet(f"{desk.root}/{name}") for name, schema in (("advances", CONSIGNACION), ("reports", LEGALIZACION))]
    query = start_overdue_stream(*streams, *(f"{desk.root}/{name}" for name in ("marks", "out", "state")), days=10, available_now=True)
    query.awaitTermination()
    joins = [op for progress in query.recentProgress for op in progress["stateOperators"] if op["operatorName"] == "symmetricHashJoin"]
    assert 0 < max(op["numRowsTotal"] for op in joins) < 10
