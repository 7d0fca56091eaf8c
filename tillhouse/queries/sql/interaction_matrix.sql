WITH {shared/pairs}
SELECT *, (purchases > 0)::INT AS preference, (1 + 40 * interactions)::DOUBLE AS confidence FROM pairs
