"""Readers that turn raw tables into clean point sets (id, features[, weight])."""
