-- The enclosing row's "part" as a percentage of its "whole", to one decimal, halves away from zero.
SELECT CASE WHEN whole > 0 THEN
    sign(part) * (((abs(part) * 100)::HUGEINT * 2000 + (whole * 100)::HUGEINT) // (whole * 200)::HUGEINT) / 10::DOUBLE
END
