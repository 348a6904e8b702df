"""Pure-Python, row-by-row reference implementations of the plans, sharing no logic with the library.

Each public function is named after a plan, takes `Tables` and yields the plan's expected rows.
"""
