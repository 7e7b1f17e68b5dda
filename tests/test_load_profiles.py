"""Profiles after each cost workbook, against sorting all values loaded so far; made-up worksheets."""

import bisect
import random

from ledgerlake.plans import load_profiles
from ledgerlake.plans.load_profiles import cost_load_profiles, read_load_summaries, summarise_loads
from ledgerlake.sources.tables import COST_SHEET_ROWS


def workbook(name, values):
    header = [(name, "MOVIMIENTO_ORDENES", 1, ["TITULO"]), (name, "MOVIMIENTO_ORDENES", 2, ["ORDEN", "OP", "VR. CONTRATADO"])]
    return header + [(name, "MOVIMIENTO_ORDENES", i + 3, [str(i), "x", None if v is None else str(v)]) for i, v in enumerate(values)]


def test_profiles_of_all_loads_so_far(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(load_profiles, "SKETCH_SIZE", 400)  # small enough for the sketches to approximate
    random_, root = random.Random(8), f"{scratch_dir}/loads"
    loads = {"a.xlsm": [], "b.xlsm": [random_.randint(1, 10**6) for _ in range(4000)], "c.xlsm": [None, 7],
             "d.xlsm": [random_.choice((5, 10**7)) for _ in range(3000)]}
    assert summarise_loads(spark.createDataFrame(workbook("b.xlsm", loads["b.xlsm"]), COST_SHEET_ROWS), root) == 2
    every = spark.createDataFrame([row for name, values in loads.items() for row in workbook(name, values)], COST_SHEET_ROWS)
    assert summarise_loads(every, root) == 6 and summarise_loads(every, root) == 0

    got = {r.archivo: r for r in cost_load_profiles(read_load_summaries(spark, root)).where("columna = 'vr_contratado'").collect()}
    assert set(got) == set(loads)
    so_far, missing = [], 0
    for name, values in loads.items():
        row = got[name]
        so_far = sorted(so_far + [float(v) for v in values if v is not None])
        missing += values.count(None)
        assert (row.valores, row.nulos) == (len(so_far), missing)
        assert (row.minimo, row.maximo) == ((so_far[0], so_far[-1]) if so_far else (None, None))
        for share, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if not so_far:
                assert quartile is None
                continue
            first, last = bisect.bisect_left(so_far, quartile), bisect.bisect_right(so_far, quartile)
            assert first < last and first - 0.01 * len(so_far) <= share * len(so_far) <= last + 0.01 * len(so_far)
