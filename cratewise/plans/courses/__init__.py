"""Jobs for the nested training course documents and learner progress."""
