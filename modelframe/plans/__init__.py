"""Prebuilt jobs, organized as one package per study.

Every job takes a SparkSession and an input directory and returns its main result. Jobs that produce multiple
tables also take an output directory, where they write all their tables, reports and models.
"""
