"""Generate a small synthetic workspace with deliberate data quality issues, including malformed JSON.

Values are drawn from small pools, so ties, duplicates, cycles and dangling references are common. Every optional
column is often null, and any part of a JSON document may be missing or have the wrong type.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.helpers import artifact, at, page, write_export

NAMES = [
    *(
        "pl_core_ingest",
        "pl_core_notify",
        "ledger_a",
        "Ledger_a",
        "ledger_ab",
        "ledger a",
        "CAFÉ_x",
        "cafe_x",
    ),
    *(
        "",
        " ",
        "x_raw_1",
        "audit",
        "a",
        "b",
        "ab",
        "7",
        "склад",
        "在庫",
        "😀",
        "\uffee",
        "tr_core_arrival",
    ),
]
STEPS = ["a", "b", "c", "d", "e", "A", "", "7"]
RUN_STATUSES = (
    ["Succeeded"] * 6
    + ["Failed"] * 4
    + ["Queued", "InProgress", "Cancelling", "Cancelled", "failed", ""]
)
ATTEMPT_STATUSES = [
    "Succeeded",
    "Failed",
    "Failed",
    "Skipped",
    "Skipped",
    "Skipped",
    "InProgress",
    "failed",
]
KINDS = [
    "pipelines",
    "notebooks",
    "sqlScripts",
    "datasets",
    "linkedServices",
    "triggers",
    "",
    "é/%*",
]
TOOLS = [
    *("get_pipeline_run", "get_activity_runs", "get_pipeline_metrics") * 3,
    *(
        "get_pipeline",
        "get_notebook",
        "get_sql_script",
        "get_dataset",
        "get_linked_service",
        "run_pipeline",
    ),
    *(
        "cancel_pipeline_run",
        "create_x",
        "update_",
        "delete_dataset",
        "list_datasets",
        "createx",
        "Get_pipeline",
    ),
]
MESSAGES = [
    "",
    " ",
    "Stopped on request",
    "read timeout",
    "Timeout",
    "disk 3 full",
    "é" * 1000,
    "😀" * 1001,
]
CODE_SNIPPETS = [
    "select * from STG.ledger_a",
    "\n",
    " \t\r\n",
    "stg.led",
    "ger_x -- c\nstg.ledger_1",
    "x = 1\r\ny = 2",
    "",
]
INVALID_VALUES = [
    None,
    "",
    " ",
    "7",
    7,
    0,
    -1,
    2.5,
    3.0,
    10**20,
    True,
    False,
    [],
    ["a"],
    {},
    {"name": "a"},
]


class _WorkspaceGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def maybe(self, value, null_probability: float = 0.12):
        return None if self.random.random() < null_probability else value

    def several(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def most(self, options: list) -> list:
        return self.random.sample(options, len(options) * 5 // 6)

    def name(self) -> str:
        return self.pick(*NAMES)

    def workflow(self) -> str:
        return self.pick(NAMES[0], self.name(), self.name())

    def run_id(self) -> str:
        return f"r{self.pick(1, self.random.randrange(30), self.random.randrange(330))}"

    def time(self) -> datetime:
        day = self.pick(3, 8, 23, 24, 24, 29, 30, 30, 31, self.random.randint(1, 33))
        return at(day, self.pick(0, 0, 0.5, 1, 2, 23.75)) + timedelta(
            microseconds=self.pick(0, 0, 0, 1, -1, 500_000)
        )

    def iso(self) -> str:
        tz = timezone(timedelta(minutes=self.pick(0, 0, 330, -480)))
        timestamp = self.time().astimezone(tz).isoformat().replace("+00:00", "Z")
        return self.pick(
            *[timestamp] * 12,
            timestamp[:19],
            timestamp[:10],
            "2024-02-30T00:00:00Z",
            "soon",
        )

    def duration(self) -> int:
        return self.pick(
            0,
            -5,
            1000,
            1000,
            1001,
            1100,
            1_800_000,
            3_601_001,
            self.random.randrange(5000),
            10**12,
        )

    def damaged(self, value):
        """Recursively corrupt a value by randomly dropping keys and substituting invalid values."""
        if self.random.random() < 0.03:
            return self.pick(*INVALID_VALUES)
        if isinstance(value, dict):
            return {
                key: self.damaged(item)
                for key, item in value.items()
                if self.random.random() > 0.03
            }
        return (
            [self.damaged(item) for item in value] if isinstance(value, list) else value
        )

    def text(self, value) -> str:
        text = json.dumps(
            self.damaged(value),
            ensure_ascii=self.pick(True, False),
            indent=self.pick(None, None, 1),
        )
        return self.pick(
            *[text] * 40,
            f" {text}\n",
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"{text}]",
            "",
            "<html>",
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def parameters(self) -> dict:
        return {
            key: self.pick(*INVALID_VALUES)
            for key in self.several(lambda: self.pick("p", "q", "P", "a.b", ""), 3)
        }

    def run(self, run_id: str) -> dict:
        return {
            "run_id": run_id,
            "run_group_id": self.maybe(self.pick("", self.run_id(), self.run_id())),
            "pipeline_name": self.workflow(),
            "parameters": self.maybe(self.text(self.parameters())),
            "run_start": self.maybe(self.time()),
            "run_end": self.maybe(self.time()),
            "duration_ms": self.maybe(self.duration()),
            "status": self.pick(*RUN_STATUSES),
            "message": self.maybe(self.pick(*MESSAGES)),
            "last_updated": self.maybe(self.time()),
            "annotations": self.maybe(self.text(["x"])),
            "run_dimension": self.maybe(self.text({"zone": self.name()})),
            "is_latest": self.maybe(self.pick(True, True, False)),
        }

    def attempt(self, number: int) -> dict:
        run_id = self.run_id()
        copy_metrics = {
            key: self.random.randrange(100)
            for key in ("rowsRead", "rowsCopied", "dataWritten")
        }
        error = {
            "errorCode": self.pick("E1", "E2", ""),
            "message": self.pick(*MESSAGES),
            "failureType": self.name(),
        }
        return {
            "activity_run_id": f"a{number}",
            "pipeline_run_id": run_id,
            "pipeline_name": self.pick(
                *[NAMES[int(run_id[1:]) % len(NAMES)]] * 9, self.name()
            ),
            "activity_name": self.pick(*STEPS),
            "activity_type": self.pick(
                "Copy", "Copy", "Notebook", "ExecutePipeline", "copy"
            ),
            "linked_service_name": self.maybe(self.pick(*NAMES[4:10])),
            "status": self.pick(*ATTEMPT_STATUSES),
            "activity_run_start": self.maybe(self.time()),
            "activity_run_end": self.maybe(self.time()),
            "duration_ms": self.maybe(self.duration()),
            "input": self.maybe(self.text({"notebook": self.name()})),
            "output": self.maybe(
                self.text(
                    {"pipelineRunId": f"r{self.random.randrange(330)}", **copy_metrics}
                )
            ),
            "error": self.maybe(self.text(error)),
            "raw": self.maybe(self.text(self.parameters())),
        }

    def firing(self, number: int) -> dict:
        start = self.time()
        end = start + timedelta(hours=self.pick(-1, 0, 0.5, 1, 1, 30))
        window = {
            "windowStart": self.pick(*[start.isoformat()] * 9, "soon", None),
            "windowEnd": end.isoformat(),
        }
        return {
            "trigger_run_id": f"t{number}",
            "trigger_name": self.pick(*NAMES[-4:], ""),
            "trigger_type": self.pick(
                "TumblingWindowTrigger", "TumblingWindowTrigger", "EventTrigger"
            ),
            "trigger_run_timestamp": self.maybe(self.time()),
            "status": self.pick(
                "Succeeded", "Succeeded", "Failed", "Inprogress", "InProgress"
            ),
            "message": self.maybe(self.pick(*MESSAGES)),
            "properties": self.maybe(window),
            "triggered_pipelines": self.maybe(
                {name: self.maybe(self.run_id()) for name in self.several(self.name, 2)}
            ),
        }

    def reference(self) -> dict:
        return {"referenceName": self.name()}

    def activity(self, name: str) -> dict:
        upstream_steps = STEPS[: STEPS.index(name)] or ["gone"]
        policy = {
            "retry": self.pick(0, 1, 3),
            "timeout": self.pick("00:00:01", "0.12:00:00", "12 hours"),
            "secureInput": self.pick(True, False, False, "true"),
            "secureOutput": self.pick(True, False, False, 1),
        }
        return {
            "name": name,
            "dependsOn": self.several(
                lambda: {
                    "activity": self.pick(*self.pick(*[upstream_steps] * 12, STEPS))
                },
                3,
            ),
            "policy": policy,
            self.pick("inputs", "outputs"): self.several(self.reference, 1),
            self.pick(
                "notebook", "linkedServiceName", "pipeline", *["other"] * 4
            ): self.reference(),
        }

    def cell(self) -> dict:
        return {
            "cell_type": self.pick("code", "code", "markdown", "raw", "Code"),
            "source": self.several(lambda: self.pick(*CODE_SNIPPETS), 5),
            "outputs": self.several(dict, 1),
        }

    def definition(self, kind: str) -> dict:
        if kind == "pipelines":
            param_types = (
                "String",
                "SecureString",
                "Int",
                "Float",
                "Bool",
                "Array",
                "Object",
                "int",
            )
            duration_limit = self.pick(
                "00:00:01",
                "00:30:00",
                "1.00:00:00",
                "0001.99:99:99",
                "1:00:00",
                "00:00:01\n",
                "PT1H",
            )
            param_specs = {
                key: {
                    "type": self.pick(*param_types),
                    "defaultValue": self.pick(None, 0, ""),
                }
                for key in "pq"
            }
            return {
                "activities": [
                    self.activity(name)
                    for name in self.several(lambda: self.pick(*STEPS), 12)
                ],
                "parameters": param_specs,
                "concurrency": self.pick(1, 2, 50),
                "policy": {"elapsedTimeMetric": {"duration": duration_limit}},
                "folder": {"name": self.pick("a", "a/b", "/a//b/", "A/ b/c", "", "/")},
            }
        if kind == "notebooks":
            return {
                "cells": self.several(self.cell, 4),
                "bigDataPool": self.reference(),
                "sessionProperties": {
                    "driverCores": 4,
                    "executorCores": self.pick(2, 8),
                    "numExecutors": 3,
                },
                "metadata": {"language_info": {"name": self.pick("python", "", None)}},
                "language_info": {"name": "scala"},
            }
        if kind == "sqlScripts":
            query = "".join(self.several(lambda: self.pick(*CODE_SNIPPETS), 6))
            return {
                "content": {
                    "query": query,
                    "currentConnection": {"poolName": self.name()},
                }
            }
        if kind == "datasets":
            columns = self.several(
                lambda: {
                    "name": self.pick(*STEPS),
                    "type": self.pick("Int", "String", None),
                },
                5,
            )
            return {
                "type": "Table",
                "linkedServiceName": self.reference(),
                "structure": columns,
                "description": " é ",
            }
        if kind == "linkedServices":
            return {"type": "Store", "connectVia": self.reference()}
        pipeline_refs = self.several(lambda: {"pipelineReference": self.reference()}, 1)
        return {
            "pipelines": pipeline_refs,
            "runtimeState": self.pick("Started", "Stopped", "Disabled"),
        }

    def artifact(self, kind: str, name: str) -> dict:
        return artifact(
            kind,
            name,
            self.text(self.definition(kind)),
            etag=self.maybe(self.pick("1", "2")),
        )

    def change(self, number: int) -> dict:
        key = {
            "kind": self.pick(*KINDS, "pipelines", "pipelines", "datasets", "datasets"),
            "name": self.workflow(),
        }
        is_delete = self.random.random() < 0.25
        record = (
            {}
            if is_delete
            else {
                column: self.maybe(value)
                for column, value in self.artifact(**key).items()
            }
        )
        return (
            record
            | key
            | {"change_seq": number, "changed_at": self.time(), "is_delete": is_delete}
        )

    def resource(self, kind: str, name: str) -> dict:
        state_keys = ("state", "status", "provisioningState")
        states = {
            key: self.pick("Online", "Started", "Offline", "online")
            for key in state_keys
        }
        capacity = {
            "nodeSize": "Small",
            "nodeCount": 3,
            "autoScale": {"maxNodeCount": 9},
            "maxSizeBytes": 2**62,
        }
        properties = self.text({"type": "Managed"} | states | capacity)
        sku = self.maybe(self.text({"name": "S1"}))
        return self.artifact(kind, name) | {
            "location": self.maybe("north"),
            "sku": sku,
            "properties": properties,
        }

    def record(self, entity: str) -> dict:
        if entity == "pipelineRuns":
            return {
                key: self.iso() for key in ("runStart", "runEnd", "lastUpdated")
            } | {
                "runId": self.run_id(),
                "runGroupId": self.run_id(),
                "pipelineName": self.name(),
                "status": self.pick(*RUN_STATUSES),
                "message": self.pick(*MESSAGES),
                "isLatest": True,
                "durationInMs": self.duration(),
                "parameters": self.parameters(),
            }
        if entity == "activityRuns":
            string_fields = (
                "pipelineName",
                "activityName",
                "activityType",
                "status",
                "linkedServiceName",
            )
            return (
                {key: self.run_id() for key in ("activityRunId", "pipelineRunId")}
                | {key: self.name() for key in string_fields}
                | {
                    "activityRunStart": self.iso(),
                    "activityRunEnd": self.iso(),
                    "durationInMs": self.duration(),
                }
                | {
                    key: self.pick(*INVALID_VALUES)
                    for key in ("input", "error", *self.several(self.name, 3))
                }
            )
        identity = {"name": self.name(), "id": "/x", "type": "t"}
        return identity | {"etag": self.pick("1", "2"), "properties": self.parameters()}

    def page(self, number: int) -> dict:
        entity = self.pick(*KINDS, *["pipelineRuns", "activityRuns"] * 4)
        links = ["p1", "p2", "p3", "P1", ""]
        body = self.text(
            {
                "value": self.several(lambda: self.record(entity), 5),
                "nextLink": self.pick(*links),
            }
        )
        listing_id = self.random.randrange(50)
        link = self.pick(None, None, *links)
        return page(number, entity, self.maybe(body, 0.03), listing_id, link) | {
            "fetched_at": self.time()
        }

    def call(self, number: int) -> dict:
        name = self.name()
        arguments = {
            "runId": self.run_id(),
            "pipelineName": self.workflow(),
            "startTime": self.iso(),
            "endTime": self.iso(),
            "name": self.pick(
                name,
                name.upper(),
                name + "b",
                name[1:],
                "é" + name[1:],
                name[:2] + "xy" + name[2:],
            ),
            "definition": self.pick(*INVALID_VALUES),
            "days": self.pick(0, 1, 7, 36500, 36501, -1, "1", 1.0),
        }
        return {
            "call_id": number,
            "called_at": self.time(),
            "host_name": "h1",
            "tool_name": self.pick(*TOOLS),
            "arguments": self.maybe(self.text(arguments), 0.05),
        }

    def error(self, number: int) -> dict:
        message = self.pick(*MESSAGES)
        nested_error = {"error": {"message": self.pick(*MESSAGES)}}
        variants = [
            message,
            {"message": message} | nested_error,
            {"response": {"data": nested_error}},
            [nested_error],
        ]
        payload = self.text(self.pick(*variants * 4, *INVALID_VALUES))
        edge_cases = [
            '{"message":"a","message":"b"}',
            "{'message':'a'}",
            '{"a":NaN}',
            "[1,]",
            '"NaN,]"',
            "01",
            "1 2",
        ]
        return {
            "error_id": number,
            "call_id": self.maybe(self.random.randrange(450)),
            "occurred_at": self.time(),
            "context": self.name(),
            "error_class": self.pick("api", "api", "auth", "config", "other", "API"),
            "message": self.maybe(self.pick(*MESSAGES)),
            "status_code": self.maybe(
                self.pick(399, 400, 401, 403, 404, 408, 409, 429, 499, 500)
            ),
            "system_code": self.pick(
                None, None, "ENOTFOUND", "ECONNREFUSED", "ETIMEDOUT", "etimedout"
            ),
            "service_code": self.pick(None, "", "Busy"),
            "details": self.maybe(
                self.several(
                    lambda: self.maybe({"message": self.pick(None, "", "d")}), 3
                )
            ),
            "request_id": self.pick(None, "", "q1"),
            "attempt": self.pick(-1, 0, 0, 1, 2, 3, 70),
            "payload": self.maybe(
                self.pick(payload, payload, payload, self.pick(*edge_cases))
            ),
        }

    def log_line(self, number: int) -> dict:
        event_types = (
            "api_call",
            "api_error",
            "tool_call",
            "tool_result",
            "tool_error",
            "auth_error",
            "auth_success",
            "x",
        )
        ts = f"{self.time():%Y-%m-%d %H:%M:%S}"
        record = {
            key: self.name() for key in ("level", "service", "version", "error")
        } | {
            "timestamp": self.pick(
                *[ts] * 9,
                ts + "Z",
                ts + "\n",
                "2024-02-30 00:00:00",
                "2024-1-3 00:00:00",
            ),
            "type": self.pick(*event_types),
            "message": self.pick(*event_types),
            "method": self.pick("GET", "get", ""),
            "statusCode": self.pick(200, 429, "429"),
            "url": self.pick(
                "/a/b/c?x=/1",
                "/a/b",
                "/a/",
                "/a",
                "",
                "a/b/c/d",
                "?/a/b",
                "//",
                "/a\n/$1",
            ),
            "duration": self.pick(
                "5ms",
                "007ms",
                "NaNms",
                "-1ms",
                "1.5ms",
                "5ms\n",
                "1" * 19 + "ms",
                "9" * 19 + "ms",
            ),
            "toolName": self.pick("a", "A", ""),
        }
        line = self.text(record)
        return {
            "host_name": self.pick("h1", "h1", "H1", ""),
            "file_name": self.pick(*["combined.log"] * 9, "error.log"),
            "line_no": number,
            "line": self.pick(*[line] * 9, line.replace("_", "\\u005f")),
        }

    def request(self) -> dict:
        factories = {
            "runId": self.run_id,
            "runGroupId": self.run_id,
            "pipelineName": self.workflow,
        }
        factories |= {
            "status": lambda: self.pick(*RUN_STATUSES),
            "message": lambda: self.pick(*MESSAGES),
        }

        def make_filter() -> dict:
            operand = self.pick(*factories)
            operator = self.pick("Equals", "NotEquals", "In", "NotIn")
            values = (
                self.several(factories[operand], 4)
                if operator.endswith("In")
                else [factories[operand]()]
            )
            return {"operand": operand, "operator": operator, "values": values}

        def make_sort_key() -> dict:
            field = self.pick(
                *factories, "runStart", "runEnd", "lastUpdated", "durationInMs"
            )
            return {"orderBy": field, "order": self.pick("ASC", "DESC")}

        bounds = self.several(
            lambda: self.pick("lastUpdatedAfter", "lastUpdatedBefore", "other"), 2
        )
        return {
            "filters": self.several(make_filter, 2),
            "orderBy": self.several(make_sort_key, 3),
        } | {bound: self.iso() for bound in bounds}


def write_messy_workspace(export_dir, seed: int) -> None:
    """Write all twelve export tables. Only keys and required columns satisfy the constraints of a real export."""
    gen = _WorkspaceGenerator(seed)
    resource_kinds = ("integrationRuntimes", "sparkPools", "sqlPools", "other")
    snapshots = [
        gen.run(gen.run_id()) | {"poll_id": i - 5, "received_at": gen.time()}
        for i in range(400)
    ]
    tables = {
        "run_history": [gen.run(f"r{i}") for i in range(300)],
        "run_snapshots": gen.repeated(snapshots),
        "activity_runs": gen.repeated([gen.attempt(i) for i in range(900)]),
        "trigger_runs": gen.repeated([gen.firing(i) for i in range(200)]),
        "artifacts": [
            gen.artifact(kind, name) for kind in KINDS for name in gen.most(NAMES)
        ],
        "artifact_changes": gen.repeated([gen.change(i - 5) for i in range(150)]),
        "compute_resources": [
            gen.resource(kind, name)
            for kind in resource_kinds
            for name in gen.most(NAMES)
        ],
        "list_pages": [gen.page(i) for i in range(350)],
        "run_queries": [
            {"query_id": i, "request": gen.text(gen.request())} for i in range(40)
        ],
        "tool_calls": [gen.call(i) for i in range(400)],
        "call_errors": [gen.error(i) for i in range(300)],
        "log_lines": gen.repeated([gen.log_line(i) for i in range(500)]),
    }
    for table, records in tables.items():
        write_export(export_dir, table, records)
