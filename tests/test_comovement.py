"""Correlated pairs against a plain loop over all pairs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from tessera.plans import tick_jobs
from tests.sql_check import assert_matches


def test_moving_together_equals_sql(spark, odd_dir):
    assert_matches(tick_jobs.stocks_moving_together(spark, odd_dir), tick_jobs.STOCKS_MOVING_TOGETHER_SQL, odd_dir)
