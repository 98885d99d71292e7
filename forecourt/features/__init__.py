"""Dealer indicators derived from ads, portal usage, billing, payments and web traffic using realm-specific rules."""
