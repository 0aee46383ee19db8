"""Jobs for the estate agency's users, listings, inquiries and viewings."""
