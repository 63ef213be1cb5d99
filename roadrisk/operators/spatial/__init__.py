"""Spatial joins implemented as equi-joins on grid cells."""
