"""Small random tables of synthetic edge-case data, far dirtier than real data.

Values come from low-cardinality pools, so ties, cycles, duplicates and dangling ids are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet

from tabletrace.sources.tables import local_table

NAMES = [
    "salary",
    "Salary",
    "name",
    "a,b",
    'say "x"',
    "größe",
    "GRÖßE",
    " pad ",
    "a\\b",
    "",
    None,
]
PATHS = [f"s3://lake/d{n}" for n in range(14)] + [
    "s3://lake/d1/",
    "/x/../y",
    "/a, b",
    "d2//",
    "/",
]
ATTRIBUTE_IDS = [f"n{n}" for n in range(8)]
EXPRESSION_IDS = [f"n{n}" for n in range(6, 12)]
OPERATION_IDS = [f"o{n}" for n in range(7)]
STEP_NAMES = (
    ["Project"] * 4 + ["Join"] * 3 + ["Aggregate", "Union", "Filter", "project"]
)

# 02:30 on this day does not exist in the session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


class EdgeCaseDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice
        self.logics = [self.logic() for _ in range(90)]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, pool: list, max_count: int) -> list:
        return [self.pick(pool) for _ in range(self.random.randint(0, max_count))]

    def holey(self, **fields) -> dict:
        """Return a dict with fields randomly omitted or set to null."""
        retained = {name: value for name, value in fields.items() if self.chance(0.96)}
        return {
            name: value if self.chance(0.97) else None
            for name, value in retained.items()
        }

    def time(self) -> datetime:
        return DST_GAP_TIMESTAMP + timedelta(
            days=self.pick([-40, -31, -30, -9, 0, 0]),
            minutes=self.pick([-155, -150, -145, 0, 5, 10, 11]),
            microseconds=self.pick([0, 0, 1, 45_999]),
        )

    def ref(self) -> dict:
        ref_ids = {
            "__attrId": self.pick(ATTRIBUTE_IDS),
            "__exprId": self.pick(EXPRESSION_IDS),
        }
        key_sets = [["__attrId"]] * 6 + [["__exprId"]] * 4 + [list(ref_ids), []]
        return {key: ref_ids[key] for key in self.pick(key_sets)}

    def refs(self, count: int) -> list[dict]:
        return [self.ref() for _ in range(count)]

    def step(self, position: int) -> dict:
        output = self.some(ATTRIBUTE_IDS, 5)
        params = self.holey(
            projectList=self.refs(len(output) + self.pick([0, 0, 0, 1])),
            aggregateExpressions=self.refs(self.pick([len(output), 2])),
            groupingExpressions=self.refs(1),
            condition={"__exprId": self.pick(EXPRESSION_IDS)},
        )
        children = [
            OPERATION_IDS[position + 1],
            *self.some([*OPERATION_IDS, "nowhere"], 1),
        ]
        fields = self.holey(
            name=self.pick(STEP_NAMES), childIds=children, output=output, params=params
        )
        return {"id": OPERATION_IDS[position], **fields}

    def logic(self) -> dict:
        names = ["alias", "alias", "equalto", "equalto", "add"]
        functions = [
            {"id": expr_id}
            | self.holey(
                name=self.pick(names),
                childRefs=self.refs(self.pick([0, 1, 1, 2, 2, 2, 3])),
            )
            for expr_id in EXPRESSION_IDS[:4]
        ]
        constants = [{"id": EXPRESSION_IDS[4], "value": self.pick(["1", "it's", None])}]
        return {
            "steps": [
                self.step(position) for position in self.random.sample(range(4), 4)
            ],
            "attributes": [
                self.holey(
                    id=attr_id,
                    name=self.pick(NAMES),
                    dataType=self.pick(["int", "string"]),
                )
                for attr_id in ATTRIBUTE_IDS + self.some(ATTRIBUTE_IDS, 1)
            ],
            "expressions": self.holey(functions=functions, constants=constants),
        }

    def plan(self, plan_id: str | None) -> dict:
        path_index = self.pick([0, *range(len(PATHS))] + [0] * 8)
        template = self.pick(self.logics[4 * path_index : 4 * path_index + 14])
        inputs = [
            *PATHS[max(path_index - 3, 0) : path_index + 2],
            "outside/staff",
            "outside/staff/",
        ]
        scans = [
            {"id": op_id}
            | self.holey(
                inputSources=self.some(inputs, 2), output=self.some(ATTRIBUTE_IDS, 5)
            )
            for op_id in OPERATION_IDS[4 : self.pick([5, 6, 6, 7])]
        ]
        children = [
            self.pick(["o0"] * 8 + ["o4", "nowhere"]),
            *self.some(OPERATION_IDS, 1),
        ]
        write = self.holey(outputSource=PATHS[path_index], childIds=children)
        return self.holey(
            id=plan_id,
            operations=self.holey(write=write, reads=scans, other=template["steps"]),
            attributes=template["attributes"],
            expressions=template["expressions"],
        )

    def text(self, value) -> str | None:
        text = json.dumps(
            value,
            indent=self.pick([None, None, 1]),
            sort_keys=self.chance(0.3),
            ensure_ascii=self.chance(0.5),
        )
        malformed_variants = [
            None,
            "",
            "null",
            "7",
            text[:-1],
            f"{text} x",
            f"{text}}}",
            f"[{text}]",
            repr(value),
        ]
        return text if self.chance(0.88) else self.pick(malformed_variants)

    def repeated(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def event(self, plan_id: str | None) -> dict:
        return self.holey(
            planId=plan_id,
            timestamp=int(self.time().replace(tzinfo=timezone.utc).timestamp() * 1000),
            durationNs=self.pick([-1, 0, 10, 10, 11, 12, 30, 31, 10**15]),
            error=self.pick([None] * 12 + ["", {"code": 1}]),
            extra={"writeMetrics": self.holey(numOutputRows=self.pick([0, 5, 2**40]))},
        )

    def runs_and_messages(self) -> tuple[list, list]:
        runs, messages = [], []
        for index in range(260):
            plan_id = f"p{index}"
            app_id = self.pick(["hot", "hot", "b", "c", f"solo{index}"])
            job = self.pick(["A Job", "a job", "B\xa0Job"])
            label = self.pick([None, "", "  ", "\t", " x"])
            plan_json = self.text(self.plan(plan_id))
            runs.append(
                (plan_id, job, label, app_id, self.time(), self.time(), plan_json)
            )
            kinds = self.pick(
                [["plan", "event"]] * 4 + [self.some(["plan", "event", "Plan"], 4)]
            )
            for kind in kinds:
                msg_plan_id = self.pick([plan_id] * 10 + [None, f"p{index - 1}"])
                payload = (
                    self.text(self.event(msg_plan_id)) if kind == "event" else plan_json
                )
                seq = 3 * len(messages) - 50
                messages.append(
                    (app_id, seq, kind, msg_plan_id, self.time(), self.time(), payload)
                )
        return self.repeated(runs), self.repeated(messages)

    def archive_entry(self) -> dict:
        timestamps = [
            "2025-03-09 02:30:00.45",
            "2025-02-07 00:00:00.0",
            "2025-02-30 00:00:00.1",
            "today",
        ]
        return self.holey(
            lineage=self.plan(self.pick(["s1", "s2", "s3"])),
            application=self.pick(NAMES),
            applicationId=self.pick(["a", "b"]),
            timestamp=self.pick(timestamps),
        )

    def lineage_files(self) -> list:
        files = {}
        for index in range(60):
            entries = [
                self.archive_entry(),
                self.archive_entry(),
                self.plan("s4"),
                None,
                3,
                [1],
            ]
            plan_json = json.dumps(self.plan("s5"))
            entries += [
                plan_json,
                {"lineage": plan_json},
                self.plan("s6") | {"executionPlan": 0},
            ]
            files[f"runs/{index}.json"] = self.pick(
                [self.some(entries, 4), *entries[:3]]
            )
        for index in range(60):
            plan = self.plan(f"s{index}")
            write = (plan.get("operations") or {}).get("write") or {}
            dataset_dir = (
                write.get("outputSource") if self.chance(0.8) else self.pick(PATHS)
            )
            sidecar = self.holey(executionPlan=plan, executionEvent=self.event("s"))
            files[f"{dataset_dir}/_lineage/lineage.json"] = sidecar
        return [
            (path, self.time(), self.text(content)) for path, content in files.items()
        ]

    def csv_lines(self) -> list:
        int_values = ["", '""', "007", "+7", "-1", '"12"', "2147483647"]
        other_values = [
            "2147483648",
            "9223372036854775808",
            "1.50",
            "1.",
            " 7",
            '"1,5"',
            r'"a \"b\""',
            "٣",
        ]
        rows = []
        for index in range(24):
            feed, n_columns = self.pick([("employees", 7), ("page_views", 4)])
            pool = int_values * 3 + self.some(other_values, 2)
            for line_no in range(1, self.random.randint(2, 12)):
                fields = self.random.choices(
                    pool, k=self.pick([n_columns] * 5 + [1, n_columns + 1])
                )
                is_blank = line_no > 1 and self.chance(0.1)
                text = self.pick(["", "  "]) if is_blank else ",".join(fields)
                rows.append(
                    (
                        f"in/{index}.csv",
                        line_no,
                        feed,
                        f"H{text}" if line_no == 1 else text,
                    )
                )
        return rows

    def business_tables(self) -> dict[str, list]:
        ids = [None, -1, *range(60)]
        dept_ids = [None, *range(8)]
        salaries = [None, None, -1, 0, 2**31 - 1]
        employees = [
            (
                *map(
                    self.pick,
                    (
                        ids,
                        NAMES,
                        ids,
                        [None, 2020],
                        dept_ids,
                        ["F", "", None],
                        salaries,
                    ),
                ),
            )
            for _ in range(110)
        ]
        page_views = [
            (
                *map(
                    self.pick,
                    (NAMES, NAMES, [None, -1, 10, 11, 99], [None, 1000, 1001, 2**40]),
                ),
                self.time() if self.chance(0.9) else None,
                self.time() + timedelta(hours=self.pick([0, 48])),
            )
            for _ in range(300)
        ]
        departments = [
            (self.pick(NAMES), self.pick([*dept_ids[:6], 99])) for _ in range(12)
        ]
        domains = [(self.pick(NAMES[2:]), self.pick(NAMES)) for _ in range(12)]
        tables = {
            "employees": employees,
            "page_views": page_views,
            "departments": departments,
            "domain_codes": domains,
        }
        return {name: self.repeated(rows) for name, rows in tables.items()}


def write_edge_case_tables(spark, output_dir: Path, seed: int = 1) -> str:
    """Write all eight tables to `output_dir` as Parquet files."""
    generator = EdgeCaseDataGenerator(seed)
    runs, messages = generator.runs_and_messages()
    tables = generator.business_tables() | {
        "plan_runs": runs,
        "recorder_messages": messages,
        "lineage_files": generator.lineage_files(),
        "csv_lines": generator.csv_lines(),
    }
    for name, rows in tables.items():
        table = local_table(spark, name, rows).toArrow()
        pyarrow.parquet.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
