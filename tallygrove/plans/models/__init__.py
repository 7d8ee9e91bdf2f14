"""Jobs that fit, inspect and apply decision trees and random forests."""
