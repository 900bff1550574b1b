"""Whole jobs: read lake tables, run operators, write and report results.

Every job takes the folder of lake tables (and, where it writes, output
folders) as arguments. Jobs asked to run without an output folder write to a
fresh folder under the session's shared checkpoint folder.
"""
