"""Jobs for the restaurant's diners, menu, reservations and orders."""
