"""Looking into physical plans."""

import re

UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"


def get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def find_unscalable_operators(frame):
    """Cross joins, row-at-a-time Python, and sorts of everything in one task."""
    return re.findall(UNSCALABLE_PLAN_PATTERN, get_physical_plan(frame))


def get_final_plan(frame):
    """The plan as it was run, after adaptive execution."""
    frame.toArrow()
    return get_physical_plan(frame).partition("== Initial Plan ==")[0]
