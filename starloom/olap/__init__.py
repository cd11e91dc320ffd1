"""OLAP reports over the star schema: roll-up, drill-down, slice, dice, pivot and related views."""
