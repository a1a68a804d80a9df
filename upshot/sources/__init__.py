"""Readers and writers for experiment tables, saved splits and class weights."""
