"""DataFrame operators: cleaning, profiling, correlation pruning, ranking and binning, feature
scoring, sampling and splitting, scaling, evaluation, trees and networks."""
