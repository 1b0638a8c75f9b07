"""Structured Streaming versions of the jobs: the same results kept current as files arrive.

Each query reads arriving files with an explicit schema, keeps its progress
in a checkpoint folder and writes through an idempotent sink, so a restart
after a stop neither loses nor repeats input.
"""
